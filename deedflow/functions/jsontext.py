"""JSON payload expressions.

Staging keeps each export row as a JSON object of text.  Reading a field back
must give the text as written: a JSON string with its escapes undone, and a
JSON number with its own spelling (``2.0`` stays ``2.0``).  Spark's variant
type respells numbers (``2.0`` becomes ``2``), so fields are read with
``from_json`` into string fields.  That parser respells some numbers as well
(``1.50``, ``1e3``, a large or very long float), so numbers are quoted first, or
taken from the payload where the parser has respelled them.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The functions of this module run inside Python workers; ship them with each
# task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text of a parsed value that may stand for a JSON number.
_NUMBER_TEXT = r"^-?\d+(\.\d+)?(E-?\d+)?$"
# Number tokens that the parser respells: with an exponent, a zero at the end of
# two or more decimals, more digits than a double keeps, eight or more whole
# digits before a point, or a negative zero.
_RESPELLED = r":\s*-?(\d[\d.]*[eE]|\d+\.\d+0[\s,}]|[\d.]{16,}|\d{8,}\.|0\.000|0[\s,}])"


def pack_json(columns: list[str] | tuple[str, ...]) -> Column:
    """One JSON object of the given text columns, nulls written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def payload_fields(payload: Column, keys: list[str] | tuple[str, ...]) -> Column:
    """A struct of the named top-level fields as text (one JSON parse per row).

    A missing key or JSON null gives null; lookups are case-sensitive; when a
    key repeats, its last value counts.  Text that is not a JSON object fails
    the job.

    Numbers behind the keys are put in quotes before parsing, so that the parser
    can't respell them.  A payload without any number, as today's loads write it,
    skips that slower search.
    """
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    names = "|".join(re.escape(k) for k in keys)
    number = rf'(?<!\\)("(?:{names})"\s*:\s*)(-?\d[\d.eE+-]*)'
    quoted = F.when(payload.rlike(r'"\s*:\s*-?\d'), F.regexp_replace(payload, number, '$1"$2"')).otherwise(payload)
    return F.from_json(quoted, schema, {"mode": "FAILFAST"})


def payload_entries(payload: Column) -> Column:
    """All top-level ``(key, value)`` pairs of a JSON object as text.

    Returns ``array<struct<key string, value string>>``; a repeated key keeps
    only its last value.  Text that is not a JSON object fails the job.

    Higher-order functions run interpreted, so the per-entry lambdas are
    applied only to rows that need them: rows with a repeated key, or with a
    number that the parser respells.  Other rows stay on native, code-generated
    expressions.
    """
    parsed = F.from_json(payload, T.MapType(T.StringType(), T.StringType()), {"mode": "FAILFAST"})
    entries = F.map_entries(parsed)
    has_repeats = F.size(F.array_distinct(F.map_keys(parsed))) < F.size(entries)
    last = F.when(
        has_repeats,
        F.filter(
            entries,
            lambda e, i: ~F.exists(
                F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]
            ),
        ),
    ).otherwise(entries)

    def exact(e: Column) -> Column:
        pattern = F.concat(F.lit(r'(?s)^.*"\Q'), e["key"], F.lit(r'\E"\s*:\s*(-?\d[\d.eE+-]*)'))
        raw = F.call_function("regexp_extract", payload, pattern, F.lit(1))
        return F.when(
            e["value"].rlike(_NUMBER_TEXT),
            F.coalesce(F.nullif(raw, F.lit("")), e["value"]),
        ).otherwise(e["value"])

    fixed = F.transform(last, lambda e: F.struct(e["key"].alias("key"), exact(e).alias("value")))
    return F.when(payload.rlike(_RESPELLED), fixed).otherwise(last)


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(name: str):
    raise ValueError(f"not valid JSON: {name}")


def _load(text: str):
    return json.loads(
        text,
        parse_int=_Number,
        parse_float=_Number,
        parse_constant=_reject_constant,
    )


def _dump(value) -> str:
    if isinstance(value, dict):
        items = ", ".join(
            json.dumps(k, ensure_ascii=False) + ": " + _dump(value[k]) for k in sorted(value)
        )
        return "{" + items + "}"
    if isinstance(value, list):
        return "[" + ", ".join(_dump(v) for v in value) + "]"
    if isinstance(value, _Number):
        return str(value)
    return json.dumps(value, ensure_ascii=False)


def canonical_text(text: str | None, field: str | None = None, value: str | None = None) -> str | None:
    """Canonical JSON text, optionally with one top-level string field set.

    Keys are sorted by code point at every depth, items are separated by
    ``", "`` and keys by ``": "``, non-ASCII characters are written as
    themselves and numbers keep their spelling.  Invalid JSON raises.
    """
    if text is None:
        return None
    doc = _load(text)
    if field is not None:
        if not isinstance(doc, dict):
            raise ValueError("workflow state must be a JSON object")
        doc[field] = value
    return _dump(doc)


@F.pandas_udf(T.StringType())
def canonical_json(docs: pd.Series) -> pd.Series:
    """Vectorised :func:`canonical_text` over a column of JSON documents."""
    return docs.map(lambda d: canonical_text(d) if d is not None else None)


@F.pandas_udf(T.StringType())
def canonical_json_with_field(docs: pd.Series, fields: pd.Series, values: pd.Series) -> pd.Series:
    """Canonical JSON of each document after setting ``field`` to ``value``.

    A null document starts from an empty object.
    """
    out = []
    for doc, field, value in zip(docs, fields, values):
        out.append(canonical_text(doc if doc is not None else "{}", field, value))
    return pd.Series(out, dtype=object)
