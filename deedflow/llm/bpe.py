"""Byte-pair encoding and decoding of whole texts, vectorised over words.

Speculate and verify.  Every distinct word of a batch is first split greedily
into the longest tokens of the vocabulary, all words at once.  That split is
right exactly if each adjacent pair of its tokens is: no merge that crosses
their border may come before the merges that build them.  One vectorised check
tests all pairs; only the words with a failing pair are encoded by applying the
merges in order.  Encoded words are kept, so common words cost a table lookup.

Reads tokenizer files in the JSON format of the ``tokenizers`` library and
gives the ids that it gives.  Two ways to cut a text into words are known: byte
level with leading spaces, and lower-cased words with an end mark.  Texts that
contain the string of a special token are left to that library.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from deedflow.llm.textbytes import lower_ascii, per_process, prefix_hash, slices, span_hash

_NEVER = np.int64(1) << 40
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_CACHE_BITS = 19
_POOL = 1 << 23
# Words longer than this are merged in order at once: few texts have any.
_LONG_WORD = 48


class KeyTable:
    """Hash table from 64-bit keys to numbers that looks up whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, -1, np.int64)
        slots, rest = self._slots(keys), np.arange(len(keys))
        while len(rest):
            free = rest[self.keys[slots[rest]] == -1]
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[placed]] = keys[placed]
            self.values[slots[placed]] = values[placed]
            rest = rest[self.keys[slots[rest]] != keys[rest]]
            slots[rest] = (slots[rest] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        slots = self._slots(keys)
        there = self.keys[slots]
        found = np.where(there == keys, self.values[slots], -1)
        rest = np.flatnonzero((there != keys) & (there != -1))
        while len(rest):
            slots[rest] = (slots[rest] + 1) & ((1 << self.bits) - 1)
            there = self.keys[slots[rest]]
            same = there == keys[rest]
            found[rest[same]] = self.values[slots[rest[same]]]
            rest = rest[~same & (there != -1)]
        return found


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable bytes stand for themselves; the others, in order, take the code
    points from 256.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {chr(b if b in plain else next(spare)): b for b in range(256)}


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions starts[0], starts[0] + 1, ... for each start and count in turn."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


def _character_classes() -> np.ndarray:
    """Space, letter, number or other, for every code point."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    text = "".join(map(chr, points))
    where = np.array(points)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, text):
            classes[where[match.start() : match.end()]] = kind
    # The pattern module knows newer characters than the tokenizers library does.
    for point in np.flatnonzero(classes != _OTHER).tolist():
        if unicodedata.category(chr(point)) == "Cn":
            classes[point] = _OTHER
    return classes


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and code points of the characters of UTF-8 bytes."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    points = lead.astype(np.int64)
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int64) & 0x3F
    for low, high, mask, more in ((0xC0, 0xE0, 0x1F, 1), (0xE0, 0xF0, 0x0F, 2), (0xF0, 0xFF, 0x07, 3)):
        own = np.flatnonzero((lead >= low) & (lead < high))
        value = data[at[own]].astype(np.int64) & mask
        for k in range(1, more + 1):
            value = value << 6 | padded[at[own] + k]
        points[own] = value
    return at, points


class Encoder:
    """One tokenizer file, ready to encode and decode; keeps the words that it has encoded."""

    def __init__(self, spec: str):
        self.spec = spec
        parsed = json.loads(spec)
        model = parsed["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.ends_words = bool(suffix)
        self.classes = _character_classes()

        letters = _byte_letters()
        size = 1 + max([*vocabulary.values(), *(t["id"] for t in parsed["added_tokens"])])
        strings = [b""] * size
        codes: list[list[int]] = [[] for _ in range(size)]
        for token, i in vocabulary.items():
            ended = self.ends_words and token.endswith(suffix)
            raw = [letters[c] for c in (token[: -len(suffix)] if ended else token)]
            strings[i] = bytes(raw) + b" " * ended
            if ended and raw:
                raw[-1] += 256
            codes[i] = raw
        for token in parsed["added_tokens"]:
            strings[token["id"]] = token["content"].encode()
        self.token_sizes = np.array([len(s) for s in strings])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(strings), np.uint8)

        self.base = np.full(512, -1)
        for i, raw in enumerate(codes):
            if len(raw) == 1:
                self.base[raw[0]] = i
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocabulary[a] for a, _ in pairs])
        right = np.array([vocabulary[b] for _, b in pairs])
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self.merges = KeyTable(left << 20 | right, np.arange(len(pairs)))
        self.rank = np.full(size, -1)
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank[self.merged], self.left[self.merged], self.right[self.merged] = np.arange(len(pairs)), left, right

        self._build_prefixes(codes)
        self._forget()

    @cached_property
    def library(self):
        """The tokenizers library's own encoder, loaded only for texts that need it."""
        from tokenizers import Tokenizer

        loaded = Tokenizer.from_str(self.spec)
        loaded.no_truncation()
        loaded.no_padding()
        return loaded

    def _build_prefixes(self, codes: list[list[int]]) -> None:
        """A tree of token prefixes, over the tokens that their own string is encoded to."""
        sizes = np.array([len(c) for c in codes])
        flat = np.array([x for c in codes for x in c])
        ids, counts = self._merge(flat, np.cumsum(sizes) - sizes, sizes)
        firsts = np.cumsum(counts) - counts
        sound = (counts == 1) & (ids[np.minimum(firsts, len(ids) - 1)] == np.arange(len(codes)))
        nodes: dict[tuple[int, int], int] = {}
        token_at = [-1]
        for i in np.flatnonzero(sound & (sizes > 0) & (sizes <= _LONG_WORD)):
            node = 0
            for code in codes[i]:
                node = nodes.setdefault((node, code), len(token_at))
                if node == len(token_at):
                    token_at.append(-1)
            token_at[node] = int(i)
        keys = np.array([node << 9 | code for node, code in nodes])
        self.children = KeyTable(keys, np.array(list(nodes.values())))
        self.token_at = np.array(token_at)

    def _forget(self) -> None:
        self.known = np.zeros(1 << _CACHE_BITS, np.uint64)
        self.known_start = np.zeros(1 << _CACHE_BITS, np.int64)
        self.known_count = np.zeros(1 << _CACHE_BITS, np.int64)
        self.pool, self.pooled = np.zeros(_POOL, np.int32), 0

    def _merge(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of words, by applying the merges in order."""
        word = np.repeat(np.arange(len(starts)), sizes)
        symbols = self.base[codes]
        done_words, done_symbols = [], []
        while len(symbols):
            ranks = np.full(len(symbols), _NEVER)
            inner = np.flatnonzero(word[1:] == word[:-1])
            found = self.merges.find(symbols[inner] << 20 | symbols[inner + 1])
            ranks[inner[found >= 0]] = found[found >= 0]
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(np.append(heads, len(word)))
            least = np.repeat(np.minimum.reduceat(ranks, heads), lengths)
            over = least == _NEVER
            done_words.append(word[over])
            done_symbols.append(symbols[over])
            hit = (ranks == least) & ~over
            # Of merges that overlap, as in aaa, every other one applies, from the left.
            at = np.flatnonzero(hit)
            if len(at):
                fresh = np.ones(len(at), bool)
                fresh[1:] = (np.diff(at) > 1) | (word[at[1:]] != word[at[:-1]])
                run = np.flatnonzero(fresh)
                place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
                at = at[place % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            kept = ~over
            kept[at + 1] = False
            symbols, word = symbols[kept], word[kept]
        if not done_words:
            return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
        words, ids = np.concatenate(done_words), np.concatenate(done_symbols)
        return ids[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(starts))

    def _propose(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word and id of each token of the greedy longest match, in order."""
        ends = starts + sizes
        word, at = np.arange(len(starts)), starts.copy()
        node, reach = np.zeros(len(starts), np.int64), starts.copy()
        best = np.full(len(starts), -1)
        words, ids = [], []
        while len(word):
            inside = at < ends[word]
            child = np.full(len(word), -1)
            child[inside] = self.children.find(node[inside] << 9 | codes[at[inside]])
            moved = child >= 0
            at[moved] += 1
            node[moved] = child[moved]
            token = np.where(moved, self.token_at[child], -1)
            good = token >= 0
            best[good], reach[good] = token[good], at[good]
            stuck = ~moved
            words.append(word[stuck])
            ids.append(best[stuck])
            at[stuck], node[stuck] = reach[stuck], 0
            going = moved | ((reach < ends[word]) & (best >= 0))
            best[stuck] = -1
            if not going.all():
                word, at, node, reach, best = word[going], at[going], node[going], reach[going], best[going]
        words, ids = np.concatenate(words), np.concatenate(ids)
        order = np.argsort(words, kind="stable")
        return words[order], ids[order]

    def _fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two tokens side by side stay as they are under the merges.

        Undoes the merges next to the border, latest first.  At each step the
        symbols at the border could merge with each other; that comes first,
        and the pair is wrong, if its rank is below those of the merges undone.
        """
        fits = np.ones(len(left), bool)
        rest, a, b = np.arange(len(left)), left, right
        a_until, b_until = np.full(len(left), _NEVER), np.full(len(left), _NEVER)
        while len(rest):
            rank = self.merges.find(a << 20 | b)
            crossed = (rank >= 0) & (rank < a_until) & (rank <= b_until)
            fits[rest[crossed]] = False
            undo_a = self.rank[a] > self.rank[b]
            going = ~crossed & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            a_until = np.where(undo_a, self.rank[a], a_until)[going]
            b_until = np.where(undo_a, b_until, self.rank[b])[going]
            a, b = np.where(undo_a, self.right[a], a)[going], np.where(undo_a, b, self.left[b])[going]
            rest = rest[going]
        return fits

    def encode_words(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of distinct words."""
        short = sizes <= _LONG_WORD
        taken = np.flatnonzero(short)
        words, ids = self._propose(codes, starts[taken], sizes[taken]) if len(taken) else (taken, taken)
        wrong = ~short
        wrong[taken[words[ids < 0]]] = True
        pair = np.flatnonzero((words[1:] == words[:-1]) & (ids[1:] >= 0) & (ids[:-1] >= 0))
        wrong[taken[words[pair[~self._fits(ids[pair], ids[pair + 1])]]]] = True
        words = taken[words]
        right = ~wrong[words]
        again = np.flatnonzero(wrong)
        merged, counts = self._merge(codes[_spread(starts[again], sizes[again])], starts[again], sizes[again])
        words = np.concatenate([words[right], np.repeat(again, counts)])
        ids = np.concatenate([ids[right], merged])
        return ids[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(starts))

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte spans of the words of a slice."""
        if len(data) == 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, points = _code_points(data)
        kind = self.classes[points]
        edges = np.searchsorted(at, offsets)
        first = np.zeros(len(at) + 1, bool)
        first[edges] = True
        outset = first[:-1]
        begins = np.ones(len(at), bool)
        begins[1:] = (kind[1:] != kind[:-1]) | outset[1:]
        if self.ends_words:
            begins |= kind == _NUMBER
        else:
            # The last white character before a word stands apart; a plain space joins the word.
            before = np.flatnonzero((kind[1:] != _SPACE) & (kind[:-1] == _SPACE) & ~outset[1:])
            begins[before] = True
            begins[before[points[before] == 32] + 1] = False
        # 's, 't, 'm, 'd, 're, 've and 'll are words of their own where a word begins.
        mark = np.flatnonzero(begins & (points == 39))
        padded, stops = np.append(points, [0, 0]), np.append(first, [True, True])
        one, two = padded[mark + 1], padded[mark + 2]
        single = np.isin(one, [ord(c) for c in "stmd"]) & ~stops[mark + 1]
        double = np.zeros(len(mark), bool)
        for a, b in ("re", "ve", "ll"):
            double |= (one == ord(a)) & (two == ord(b))
        double &= ~stops[mark + 1] & ~stops[mark + 2]
        begins[mark[single | double] + 1] = False
        after = np.concatenate([mark[single] + 2, mark[double] + 3])
        begins[after[after < len(at)]] = True
        heads = np.flatnonzero(begins)
        ends = np.append(at[heads[1:]], len(data))
        if self.ends_words:
            solid = kind[heads] != _SPACE
            return at[heads[solid]], ends[solid]
        return at[heads], ends

    def _normal(self, texts: pa.Array) -> pa.Array:
        """Texts as the word vocabulary wants them: composed characters in lower case."""

        def lowered(text: str | None) -> str:
            if not text or text.isascii():
                return (text or "").lower()
            return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

        return pa.array([lowered(t) for t in texts.to_pylist()], pa.large_string())

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Slices of the texts as (ids, offsets of the rows in them)."""
        row = 0
        for _, data, offsets in slices(texts):
            count = len(offsets) - 1
            raw = data.tobytes()
            strange = []
            if any(s.encode() in raw for s in self.special):
                parts = (raw[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))
                strange = [k for k, part in enumerate(parts) if any(s.encode() in part for s in self.special)]
            if self.ends_words:
                if raw.isascii():
                    data = lower_ascii(data)
                else:
                    _, data, offsets = next(slices(self._normal(texts[row : row + count]), 1 << 62))
            ids, ends = self._encode_slice(data, offsets)
            if strange:
                rows = np.split(ids, ends[1:-1])
                for k in strange:
                    text = texts[row + k].as_py()
                    rows[k] = np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32)
                ids, ends = np.concatenate(rows), np.cumsum([0, *map(len, rows)])
            yield ids, ends
            row += count

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = self._words(data, offsets)
        keys = span_hash(prefix_hash(data), starts, ends) | np.uint64(1)
        slots = (keys >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        missing = np.flatnonzero(self.known[slots] != keys)
        found, counts = self.known_start[slots], self.known_count[slots]
        if len(missing):
            _, one, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            one = missing[one]
            sizes = ends[one] - starts[one]
            codes = data[_spread(starts[one], sizes)].astype(np.int64)
            heads = np.cumsum(sizes) - sizes
            if self.ends_words:
                codes[heads + sizes - 1] += 256
            ids, own = self.encode_words(codes, heads, sizes)
            if self.pooled + len(ids) > len(self.pool):
                # Start afresh, with room for this slice beside what it still reads.
                kept = self.pool[_spread(found, np.where(self.known[slots] == keys, counts, 0))]
                held = np.where(self.known[slots] == keys, counts, 0)
                self._forget()
                self.pool = np.zeros(max(_POOL, 2 * (len(ids) + len(kept))), np.int32)
                self.pool[: len(kept)] = kept
                found, self.pooled = np.cumsum(held) - held, len(kept)
            self.pool[self.pooled : self.pooled + len(ids)] = ids
            places = self.pooled + np.cumsum(own) - own
            self.pooled += len(ids)
            found[missing], counts[missing] = places[back], own[back]
            self.known[slots[one]], self.known_start[slots[one]], self.known_count[slots[one]] = keys[one], places, own
        ids = self.pool[_spread(found, counts)]
        totals = np.append(0, np.cumsum(counts))
        return ids, totals[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return self.token_bytes[_spread(self.token_starts[ids], self.token_sizes[ids])].tobytes()


def encoder(spec: str) -> Encoder:
    """The encoder of a tokenizer file's text, built once in each process."""
    return per_process(("encoder", spec), lambda: Encoder(spec))


def round_trip(spec: str):
    """Column function: a text's ids, as little-endian 32-bit integers, and the text decoded from them."""

    @arrow_udf("struct<ids:binary,text:string>")
    def coded(texts: pa.Array) -> pa.Array:
        coder, packed, decoded = encoder(spec), [], []
        for ids, ends in coder.encode(texts):
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                packed.append(ids[a:b].astype("<u4").tobytes())
                decoded.append(coder.decode(ids[a:b]).decode("utf-8", "replace"))
        return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(decoded, pa.string())], ["ids", "text"])

    return coded.asNondeterministic()


def with_tokens(docs: DataFrame, tokenizer_file: str, text_column: str = "text", into: str = "coded") -> DataFrame:
    """``docs`` with a struct column ``into``: the text's token ids and the text decoded from them.

    A null text counts as empty and has no tokens.  ``tokenizer_file`` is read
    here and travels with the job.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        coded = round_trip(file.read())
    return docs.select("*", coded(F.col(f"`{text_column}`")).alias(into))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its token count and digests of its token ids and of the decoded text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = with_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"),
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
