"""Small builders and comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

from deedflow.schema import LANDED_SCHEMA, SOURCE_COLUMNS


def landed_frame(spark, rows):
    """Landed rows from dicts with run_id, page_no, row_no and source cells."""
    records = []
    for r in rows:
        records.append(
            (
                r["run_id"],
                r.get("load_day", dt.date(2025, 1, 1)),
                r["page_no"],
                r["row_no"],
                *[r.get(c) for c in SOURCE_COLUMNS],
            )
        )
    return spark.createDataFrame(records, LANDED_SCHEMA)


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            return value
    return value


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(row[c]) for c in columns) for row in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in result.fetchall()]


def _key(row):
    return tuple((v is None, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual, expected, rel=1e-9, json_columns=()):
    """Multiset equality of row tuples, floats compared with ``rel``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual = sorted(actual, key=_key)
    expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        for i, (x, y) in enumerate(zip(a, e)):
            if i in json_columns:
                assert (json.loads(x) if x is not None else None) == (json.loads(y) if y is not None else None), (a, e)
            else:
                assert _close(x, y, rel), (a, e)
