"""Column functions over export text: tokens, event times, strict casts, ids."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from deedflow.functions.text import (
    event_clock,
    null_if_token,
    page_uuid,
    strict_decimal,
    strict_int,
    utc_wall_clock,
)
from deedflow.schema import NULL_TOKENS


def one(spark, column, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(column.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-01-02 03:04:05", dt.datetime(2025, 1, 2, 3, 4, 5)),
        ("2025-01-02T03:04:05", dt.datetime(2025, 1, 2, 3, 4, 5)),
        ("2025-01-02T03:04:05+04:00", dt.datetime(2025, 1, 2, 3, 4, 5)),
        ("2025-01-02T23:04:05-11:00", dt.datetime(2025, 1, 2, 23, 4, 5)),
        ("2025-01-02", dt.datetime(2025, 1, 2)),
        ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29)),
        ("2025-02-29 00:00:00", None),
        ("2025-02-30", None),
        ("2025-01-01 24:00:00", None),
        ("2025-01-01 23:60:00", None),
        ("31/02/2025", None),
        ("01/02/2025", None),
        ("2025-01-02T03:04:05+0400", None),
        ("2025-01-02 03:04", None),
        (" 2025-01-02", None),
        ("", None),
        (None, None),
    ],
)
def test_event_clock(spark, text, expected):
    assert one(spark, event_clock(F.col("v")), text) == expected


def test_event_clock_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert one(spark, event_clock(F.col("v")), "2025-03-09 02:30:00") == dt.datetime(2025, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_null_tokens_match_exactly(spark):
    for token in NULL_TOKENS:
        assert one(spark, null_if_token(F.col("v")), token) is None
    for kept in ("na", " NA", "NA ", "none", "0", "-"):
        assert one(spark, null_if_token(F.col("v")), kept) == kept


def test_strict_int(spark):
    assert one(spark, strict_int(F.col("v"), "X"), "2.0") == 2
    assert one(spark, strict_int(F.col("v"), "X"), "3") == 3
    assert one(spark, strict_int(F.col("v"), "X"), "2.000") == 2
    assert one(spark, strict_int(F.col("v"), "X"), None) is None
    for bad in ("2.5", "abc", "1e3"):
        with pytest.raises(Exception):
            one(spark, strict_int(F.col("v"), "X"), bad)


def test_strict_decimal(spark):
    assert one(spark, strict_decimal(F.col("v"), "X"), "1250000.50") == decimal.Decimal("1250000.5")
    assert one(spark, strict_decimal(F.col("v"), "X"), "1.5E7") == decimal.Decimal("15000000")
    assert one(spark, strict_decimal(F.col("v"), "X"), "0") == decimal.Decimal("0")
    with pytest.raises(Exception):
        one(spark, strict_decimal(F.col("v"), "X"), "abc")


def test_utc_wall_clock_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        instant = spark.sql("select timestamp'2025-01-02 05:00:00+04:00' as v")
        got = instant.select(utc_wall_clock(F.col("v")).alias("r")).first()["r"]
        assert got == dt.datetime(2025, 1, 2, 1, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_page_uuid_is_stable_and_uuid_shaped(spark):
    df = spark.createDataFrame([(1, 0), (1, 0), (1, 1)], "run bigint, page int")
    ids = [r["u"] for r in df.select(page_uuid(F.col("run"), F.col("page")).alias("u")).collect()]
    assert ids[0] == ids[1] != ids[2]
    assert all(len(i) == 36 and i.count("-") == 4 for i in ids)


def test_date_texts(spark):
    from deedflow.functions.text import iso_instant_text, json_datetime_text, request_day_text

    row = spark.sql(
        "select date'2025-01-02' d, timestamp_ntz'2025-01-02 03:04:05' t, timestamp_ntz'2025-01-02 03:04:05.25' u"
    ).select(
        request_day_text(F.col("d")).alias("a"),
        iso_instant_text(F.col("t")).alias("b"),
        iso_instant_text(F.col("u")).alias("c"),
        json_datetime_text(F.col("u")).alias("e"),
    ).first()
    assert (row["a"], row["b"], row["c"], row["e"]) == (
        "01/02/2025", "2025-01-02T03:04:05+00:00", "2025-01-02T03:04:05.250000+00:00", "2025-01-02 03:04:05"
    )


def test_init_tables_is_idempotent(spark):
    from deedflow.plans.staging import init_tables
    from deedflow.warehouse import job_warehouse

    wh = job_warehouse(spark, "init")
    init_tables(wh)
    wh.commit("stg", "wf_settings", spark.createDataFrame([(1, "k", "{}")], "id bigint, workflow_key string, workflow_settings string"))
    init_tables(wh)
    assert wh.table("stg", "wf_settings").count() == 1
    assert wh.table("stg", "raw_deals").count() == 0
