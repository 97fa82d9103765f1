"""The staging view parses payloads as JSON values."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deedflow.plans import inspect


def _staging(rows):
    folder = tempfile.mkdtemp(prefix="run-view-")
    table = pa.table(
        {
            "id": pa.array([r[0] for r in rows], pa.int64()),
            "transaction_number": pa.array([r[1] for r in rows], pa.string()),
            "payload": pa.array([r[2] for r in rows], pa.string()),
            "source_loaded_at": pa.array([dt.datetime(2025, 1, 1)] * len(rows), pa.timestamp("us")),
            "ingestion_id": pa.array([None] * len(rows), pa.string()),
        }
    )
    pq.write_table(table, f"{folder}/raw_deals.parquet")
    return folder


def test_view_keeps_last_repeated_key_and_values(spark):
    # Made-up payloads: a repeated key, an escaped slash, a non-ASCII escape, a float.
    folder = _staging([(1, "T1", '{"K":"first","R":"1 B\\/R","N":"\\u00e9","V":2.0,"K":"last"}')])
    row = inspect.staging_view(spark, folder).first()
    assert json.loads(row["payload"]) == {"K": "last", "R": "1 B/R", "N": "é", "V": 2.0}
    assert row["ingestion_id"] is None


def test_view_fails_on_invalid_json(spark):
    folder = _staging([(1, "T1", "{not json")])
    with pytest.raises(Exception):
        inspect.staging_view(spark, folder).collect()
