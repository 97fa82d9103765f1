"""Payload text extraction and canonical JSON."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from deedflow.functions.jsontext import canonical_json, canonical_text, pack_json, payload_entries, payload_fields

PAYLOAD = (
    '{"A":"1 B\\/R","B":2.0,"C":null,"D":15000000.50,"E":"\\u00e9","F":true,'
    '"G":1250000.0,"H":"1.5E7","a":"lower"}'
)


def test_fields_keep_written_text(spark):
    df = spark.createDataFrame([(PAYLOAD,)], "payload string")
    row = df.select(payload_fields(F.col("payload"), ["A", "B", "C", "D", "E", "F", "G", "H", "X"]).alias("f")).first()["f"]
    assert row["A"] == "1 B/R"
    assert row["B"] == "2.0"
    assert row["C"] is None
    assert row["D"] == "15000000.50"
    assert row["E"] == "é"
    assert row["F"] == "true"
    assert row["G"] == "1250000.0"
    assert row["H"] == "1.5E7"
    assert row["X"] is None


def test_lookups_are_case_sensitive_and_last_repeat_wins(spark):
    df = spark.createDataFrame([('{"K":"first","k":"lower","K":"last","area_en":"x"}',)], "payload string")
    row = df.select(payload_fields(F.col("payload"), ["K", "AREA_EN"]).alias("f")).first()["f"]
    assert (row["K"], row["AREA_EN"]) == ("last", None)
    entries = df.select(payload_entries(F.col("payload")).alias("e")).first()["e"]
    assert sorted((e["key"], e["value"]) for e in entries) == [("K", "last"), ("area_en", "x"), ("k", "lower")]


def test_entries_of_all_keys(spark):
    df = spark.createDataFrame([(PAYLOAD,)], "payload string")
    entries = {e["key"]: e["value"] for e in df.select(payload_entries(F.col("payload")).alias("e")).first()["e"]}
    assert entries == {
        "A": "1 B/R", "B": "2.0", "C": None, "D": "15000000.50", "E": "é", "F": "true",
        "G": "1250000.0", "H": "1.5E7", "a": "lower",
    }


def test_invalid_payload_fails(spark):
    df = spark.createDataFrame([("not json",)], "payload string")
    with pytest.raises(Exception):
        df.select(payload_entries(F.col("payload"))).collect()


def test_pack_keeps_every_key_and_nulls(spark):
    df = spark.createDataFrame([("x", None, "2.0")], "A string, B string, C string")
    assert json.loads(df.select(pack_json(["A", "B", "C"]).alias("p")).first()["p"]) == {"A": "x", "B": None, "C": "2.0"}


def test_canonical_text_rules():
    assert canonical_text('{"b": 1, "a": {"d": [3, 1, 2.0], "c": null}}') == '{"a": {"c": null, "d": [3, 1, 2.0]}, "b": 1}'
    assert canonical_text('{\n  "owner": "\\u00e9quipe",\n  "x": 1e5\n}') == '{"owner": "équipe", "x": 1e5}'
    assert canonical_text('{"q": "a\\"b\\\\c\\nd"}') == '{"q": "a\\"b\\\\c\\nd"}'
    assert canonical_text("{}") == "{}"
    assert canonical_text('{"a": 1}', "last_loaded_ts", "2025-01-01T00:00:00+00:00") == (
        '{"a": 1, "last_loaded_ts": "2025-01-01T00:00:00+00:00"}'
    )
    with pytest.raises(ValueError):
        canonical_text("{not json}")
    with pytest.raises(ValueError):
        canonical_text('{"a": NaN}')


@pytest.mark.parametrize(
    "doc",
    [
        '{"z_flag": true, "a_list": [3, 1, 2], "m": {"b": null, "a": 2.0}}',
        '{"notes": "cursor moved back after backfill \\u2192 ok", "last_loaded_id": 984808340}',
        '{"retry": {"max": 5, "backoff_s": [1, 5, 30]}, "filters": {"P_AREA_ID": ""}}',
    ],
)
def test_canonical_laws(doc):
    once = canonical_text(doc)
    assert canonical_text(once) == once
    assert json.loads(once) == json.loads(doc)
    reordered = json.dumps(dict(reversed(list(json.loads(doc).items()))), indent=2)
    assert canonical_text(reordered).replace("2.0", "2") == once.replace("2.0", "2")


def test_canonical_udf(spark):
    df = spark.createDataFrame([('{"b": 1,\n "a": "é"}',), (None,)], "d string")
    assert [r["c"] for r in df.select(canonical_json(F.col("d")).alias("c")).collect()] == ['{"a": "é", "b": 1}', None]
