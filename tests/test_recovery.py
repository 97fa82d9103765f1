"""Loads that fail or stop part-way: no half-applied run, and a rerun finishes the work.

The export rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from deedflow.functions.jsontext import payload_entries, payload_fields
from deedflow.functions.text import is_readable_event_time
from deedflow.plans import staging
from deedflow.plans.pipeline import run_cycle
from deedflow.warehouse import job_warehouse
from pyspark.sql import functions as F

from tests.helpers import landed_frame

DAY = dt.date(2025, 1, 1)
RUNS = [
    (1, DAY, dt.datetime(2025, 1, 2, 1), "schedule"),
    (2, dt.date(2025, 1, 2), dt.datetime(2025, 1, 3, 1), "schedule"),
]


def deal(run, row, key, buyers="1", when="2025-01-01 09:00:00"):
    return {
        "run_id": run, "page_no": 0, "row_no": row, "TRANSACTION_NUMBER": key, "INSTANCE_DATE": when,
        "AREA_EN": "A", "TRANS_VALUE": "100", "ACTUAL_AREA": "10", "TOTAL_BUYER": buyers,
    }


@pytest.fixture
def runs(spark):
    return spark.createDataFrame(RUNS, "run_id bigint, target_day date, started_at timestamp, run_trigger string")


def contents(wh):
    names = [("stg", "raw_deals"), ("stg", "load_ledger"), ("stg", "wf_settings"), ("stg", "quarantine"), ("dds", "fct_deals"), ("dds", "dm_areas")]
    return {name: sorted(map(str, wh.table(layer, name).collect())) for layer, name in names if wh.exists(layer, name)}


def test_first_load_into_an_empty_warehouse(spark, runs):
    wh = job_warehouse(spark, "first-load")
    fact = run_cycle(wh, landed_frame(spark, [deal(1, 0, "T1"), deal(1, 1, "T2")]), runs)
    assert {r["transaction_number"] for r in fact.collect()} == {"T1", "T2"}


def test_value_that_does_not_cast_changes_no_table(spark, runs):
    wh = job_warehouse(spark, "failed-cast")
    run_cycle(wh, landed_frame(spark, [deal(1, 0, "T1")]), runs)
    before = contents(wh)
    with pytest.raises(Exception, match="not an integer"):
        run_cycle(wh, landed_frame(spark, [deal(1, 0, "T1"), deal(2, 0, "T2", buyers="2.5")]), runs)
    assert contents(wh) == before
    # Once the run is fetched again with a readable count, it loads.
    fact = run_cycle(wh, landed_frame(spark, [deal(1, 0, "T1"), deal(2, 0, "T2", buyers="2")]), runs)
    assert {r["transaction_number"] for r in fact.collect()} == {"T1", "T2"}


@pytest.mark.parametrize("stop_after", ["raw_deals", "quarantine", "wf_settings"])
def test_rerun_after_a_stop_gives_the_same_tables(spark, runs, monkeypatch, stop_after):
    rows = [deal(1, 0, "T1"), deal(1, 1, "T2"), deal(2, 0, "T3", when="no date")]
    whole = job_warehouse(spark, "whole")
    staging.apply_runs(whole, landed_frame(spark, rows), runs)

    wh = job_warehouse(spark, "stopped")
    staging.init_tables(wh)
    commit = type(wh).commit

    def stopping(self, layer, name, *args, **named):
        written = commit(self, layer, name, *args, **named)
        if name == stop_after:
            raise RuntimeError("stopped")
        return written

    monkeypatch.setattr(type(wh), "commit", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        staging.apply_runs(wh, landed_frame(spark, rows), runs)
    monkeypatch.setattr(type(wh), "commit", commit)
    staging.apply_runs(wh, landed_frame(spark, rows), runs)

    for name in ("quarantine", "load_ledger", "wf_settings"):
        assert sorted(map(str, wh.table("stg", name).drop("id").collect())) == sorted(map(str, whole.table("stg", name).drop("id").collect()))
    assert {r["transaction_number"] for r in wh.table("stg", "raw_deals").collect()} == {"T1", "T2"}


def test_json_numbers_are_read_as_written(spark):
    numbers = ["1.50", "1e3", "123456.123456789012345", "2.0", "7", "-0", "15000000.0", "0.0001", "100"]
    rows = [(i, '{"A":' + n + ',"B":"1.5"}') for i, n in enumerate(numbers)] + [(len(numbers), '{"B": "x", "A" : 2.50}')]
    frame = spark.createDataFrame(rows, "i int, payload string")
    got = frame.select("i", payload_fields(F.col("payload"), ["A", "B"]).alias("f")).orderBy("i").collect()
    assert [r["f"]["A"] for r in got] == [*numbers, "2.50"]
    assert got[0]["f"]["B"] == "1.5"
    got = frame.select("i", F.explode(payload_entries(F.col("payload"))).alias("e")).where("e.key = 'A'").orderBy("i").collect()
    assert [r["e"]["value"] for r in got] == [*numbers, "2.50"]


def test_event_time_ends_where_the_text_ends(spark):
    texts = ["2025-01-01", "2025-01-01\n", "2025-01-01 10:00:00", "2025-01-01 10:00:00\n", "2025-01-01T10:00:00+04:00\n"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(is_readable_event_time(F.col("t"))).collect()] == [True, False, True, False, False]
