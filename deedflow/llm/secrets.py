"""Scan for credentials in text with a trigram index.

Each rule is a regular expression.  The trigrams that any match must contain
are derived from its syntax tree, as alternatives of strings whose trigrams all
have to be there.  A batch of texts is indexed by those trigrams; intersecting
and joining the posting lists leaves the texts in which a rule can match at all,
and only those are searched.  A rule without mandatory trigrams, such as one
for bare hexadecimal digits, searches every text.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from deedflow.llm.textbytes import lower_ascii, per_process, slices

# More alternatives than this are not followed; the rule then asks for less.
_MAX_STRINGS = 64


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of a group (0: the match)."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    min_length: int = 1


_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s*[A-Za-z0-9+/=]{20,})*"
    r"(?:\s*[A-Za-z0-9+/=]*\s*-----END [A-Z ]*PRIVATE KEY-----)?"
)

# In the order in which spans with the same start are listed.
RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ignore_case=True,
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]+", min_length=24),
    Rule("private_key", _KEY_BLOCK),
    Rule("forge_token", r"gh[opsur]_[A-Za-z0-9]+", min_length=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of strings, of each of which any match contains at least one.

    Literals in a row grow into strings; a choice or a short optional part
    multiplies them; anything else ends them.
    """
    found: list[set[str]] = []

    def close(current: set[str]) -> set[str]:
        if min(map(len, current)) >= 3:
            found.append(current)
        return {""}

    def exact(items) -> set[str] | None:
        """All strings that the items can match, if they are few."""
        strings = {""}
        for kind, value in items:
            if kind is syntax.LITERAL:
                more: set[str] | None = {chr(value)}
            elif kind is syntax.SUBPATTERN:
                more = exact(value[3])
            elif kind is syntax.BRANCH:
                parts = [exact(part) for part in value[1]]
                more = None if None in parts else set().union(*parts)
            elif kind is syntax.MAX_REPEAT and value[1] == 1:
                more = exact(value[2])
                more = more if more is None or value[0] == 1 else more | {""}
            elif kind is syntax.IN and all(k is syntax.LITERAL for k, _ in value):
                more = {chr(v) for _, v in value}
            else:
                more = None
            if more is None or len(strings) * len(more) > _MAX_STRINGS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    current = {""}
    for item in syntax.parse(pattern):
        strings = exact([item])
        if strings is None or len(current) * len(strings) > _MAX_STRINGS:
            current = close(current)
        else:
            current = {a + b for a in current for b in strings}
    close(current)
    return found


class _Index:
    """The trigrams that the rules ask for, and the rules ready to search."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.search = [re.compile(r.pattern.encode(), re.IGNORECASE if r.ignore_case else 0) for r in rules]
        self.wanted = [mandatory_strings(r.pattern) for r in rules]
        grams = {s[i : i + 3].lower() for sets in self.wanted for one in sets for s in one for i in range(len(s) - 2)}
        self.number = {gram: k + 1 for k, gram in enumerate(sorted(grams))}
        self.table = np.zeros(1 << 24, np.uint8 if len(grams) < 255 else np.uint16)
        for gram, k in self.number.items():
            a, b, c = gram.encode()
            self.table[a << 16 | b << 8 | c] = k

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """For each rule the rows in which it can match."""
        count = len(offsets) - 1
        postings = np.zeros((len(self.number) + 1, count), bool)
        if len(data) > 2:
            lower = lower_ascii(data).astype(np.uint32)
            codes = self.table[lower[:-2] << 16 | lower[1:-1] << 8 | lower[2:]]
            at = np.flatnonzero(codes)
            rows = np.searchsorted(offsets, at, "right") - 1
            inside = at + 3 <= offsets[rows + 1]
            postings[codes[at[inside]], rows[inside]] = True
        found = []
        for sets in self.wanted:
            possible = np.ones(count, bool)
            for strings in sets:
                any_of = np.zeros(count, bool)
                for s in strings:
                    lists = [postings[self.number[s[i : i + 3].lower()]] for i in range(len(s) - 2)]
                    any_of |= np.logical_and.reduce(lists)
                possible &= any_of
            found.append(np.flatnonzero(possible))
        return found

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """By row: (start, number of the rule, end) in bytes, in order."""
        raw, found = data.tobytes(), {}
        for k, rows in enumerate(self.candidates(data, offsets)):
            rule, search = self.rules[k], self.search[k]
            for row in rows.tolist():
                text = raw[offsets[row] : offsets[row + 1]]
                for match in search.finditer(text):
                    if match.end(rule.group) - match.start(rule.group) >= rule.min_length:
                        found.setdefault(row, []).append((match.start(), k, match.end()))
        return {row: sorted(own) for row, own in found.items()}


def _scanner(rules: tuple[Rule, ...]) -> _Index:
    return per_process(("secret-rules", tuple(map(tuple, rules))), lambda: _Index(rules))


def _per_text(texts: pa.Array, rules: tuple[Rule, ...], found: Callable, nothing: object) -> list:
    results = []
    for _, data, offsets in slices(texts):
        spans = _scanner(rules).spans(data, offsets)
        for row in range(len(offsets) - 1):
            own = spans.get(row)
            results.append(found(data[offsets[row] : offsets[row + 1]], own) if own else nothing)
    return results


def secret_spans(rules: tuple[Rule, ...] = RULES):
    """Column function: the secrets of a text as (kind, start, end) in characters, end exclusive.

    Matches of one rule don't overlap; those of different rules may.  A null
    or empty text has none.
    """

    def in_characters(text: np.ndarray, own: list[tuple[int, int, int]]) -> list[dict]:
        before = np.append(0, np.cumsum((text & 0xC0) != 0x80))
        return [{"kind": rules[k].kind, "start": int(before[a]), "end": int(before[b])} for a, k, b in own]

    @arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(_per_text(texts, rules, in_characters, []), kind)

    return spans.asNondeterministic()


def masked(rules: tuple[Rule, ...] = RULES):
    """Column function: a text with each secret replaced by its kind in angle brackets; null stays null."""

    def replaced(text: np.ndarray, own: list[tuple[int, int, int]]) -> str:
        raw, parts, done = text.tobytes(), [], 0
        for start, k, end in own:
            if start >= done:
                parts += [raw[done:start], f"<{rules[k].kind}>".encode()]
            done = max(done, end)
        return b"".join([*parts, raw[done:]]).decode()

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        changed = pa.array(_per_text(texts, rules, replaced, None), pa.string())
        return pa.compute.coalesce(changed, texts.cast(pa.string()))

    return mask


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the basic kinds, a digest of their spans, and all spans as text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", secret_spans()("text").alias("s"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of_kinds(*kinds):
        return F.filter("s", lambda s: s["kind"].isin(*kinds))

    basic = of_kinds(*BASE_KINDS)
    counts = [F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text`` and ``n_chars`` brought up to date."""
    changed = docs.withColumn("text", masked()("text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


cloudpickle.register_pickle_by_value(sys.modules[__name__])
