"""Clean-up keeps every current row, and the change report equals loading run by run.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from deedflow.plans import models, pipeline, staging, upkeep
from deedflow.warehouse import job_warehouse, temporary_tables

from tests.helpers import landed_frame, rows_of_spark

DAY = dt.date(2025, 1, 1)
RUNS_SCHEMA = "run_id bigint, target_day date, run_trigger string, started_at timestamp"


def landed(spark, keys_of_runs):
    rows = [
        {"run_id": run, "page_no": 0, "row_no": i, "TRANSACTION_NUMBER": key, "INSTANCE_DATE": "2025-01-01"}
        for run, keys in keys_of_runs.items() for i, key in enumerate(keys)
    ]
    return landed_frame(spark, rows)


def runs_at(spark, hours):
    return spark.createDataFrame(
        [(run, DAY, "schedule", dt.datetime(2025, 1, 2, hour, tzinfo=dt.timezone.utc)) for run, hour in hours.items()], RUNS_SCHEMA
    )


def folders_of(wh, layer, name):
    root = f"{wh.root}/{wh.databases[layer]}.db/{name}".removeprefix("file:")
    return sorted(os.listdir(root)) if os.path.exists(root) else []


def test_clean_up_deletes_only_replaced_versions(spark):
    wh = job_warehouse(spark, "clean-up")
    table = lambda rows: spark.createDataFrame(rows, "k bigint, v string").coalesce(1)
    wh.commit("stg", "t", table([(0, "first")]))
    wh.commit("stg", "t", table([(i, "old") for i in range(100)]))
    wh.merge("stg", "t", table([(1, "new")]), "k")
    wh.merge("stg", "t", table([(2, "new")]), "k")
    expected = sorted(rows_of_spark(wh.table("stg", "t"), ["k", "v"]))
    size = wh.table_bytes("stg", "t")
    wh.clean_up(dt.timedelta(hours=1))
    assert wh.table_bytes("stg", "t") == size
    wh.clean_up(dt.timedelta(0))
    assert len(folders_of(wh, "stg", "t")) == 1
    assert wh.table_bytes("stg", "t") < size
    assert sorted(rows_of_spark(wh.table("stg", "t"), ["k", "v"])) == expected
    assert sorted(rows_of_spark(spark.table(wh.qualified("stg", "t_latest")), ["k", "v"])) == expected
    # A rewrite takes the merged rows in; the next clean-up deletes their own table.
    wh.commit("stg", "t", table([(9, "rebuilt")]))
    wh.clean_up(dt.timedelta(0))
    assert not wh.exists("stg", "t_changes")
    assert rows_of_spark(spark.table(wh.qualified("stg", "t_latest")), ["k", "v"]) == [(9, "rebuilt")]
    wh.merge("stg", "t", table([(9, "again")]), "k")
    assert rows_of_spark(wh.table("stg", "t"), ["k", "v"]) == [(9, "again")]


def test_a_cycle_is_whole_after_its_clean_up(spark, sf0001):
    report = {row["table_name"]: row for row in upkeep.warehouse_cleanup(spark, sf0001).collect()}
    assert len(report) == 6
    assert all(row["bytes_after"] <= row["bytes_before"] for row in report.values())
    assert report["dds.fct_deals"]["row_count"] == pipeline.incremental_refresh(spark, sf0001).count()
    assert os.path.exists(f"{sf0001}/raw_deals.parquet")


def one_by_one(staged, fact, keys_of_runs, hours):
    """Staging and fact as dicts from key to load hour, loaded and refreshed run by run."""
    out = []
    for run in sorted(hours, key=lambda r: (hours[r], r)):
        if None in keys_of_runs[run]:
            continue
        staged.update(dict.fromkeys(keys_of_runs[run], hours[run]))
        mark = max(fact.values(), default=-1)
        fresh = {key: hour for key, hour in staged.items() if hour > mark}
        fact.update(fresh)
        out.append((run, len(set(keys_of_runs[run])), len(fresh)))
    return sorted(out)


@pytest.mark.parametrize("staged, in_fact", [({}, []), ({"a": 1, "b": 2, "c": 3, "d": 6}, ["a"]), ({"a": 1, "d": 6}, ["a", "d"])])
def test_changes_equal_loading_run_by_run(spark, staged, in_fact):
    keys = {1: ["a", "b", "a"], 2: ["c"], 3: ["x", None], 4: ["a", "e", "f"], 5: ["g"]}
    hours = {1: 5, 2: 7, 3: 8, 4: 7, 5: 9}
    wh = job_warehouse(spark, "changes")
    rows = [(i, key, '{"INSTANCE_DATE": "2025-01-01"}', dt.datetime(2025, 1, 2, hour), "x") for i, (key, hour) in enumerate(staged.items())]
    table = spark.createDataFrame(rows, staging.STAGING_SCHEMA)
    wh.commit("stg", staging.STAGING, table)
    wh.commit("dds", models.FACT, models.typed_fact(table.where(table["transaction_number"].isin(in_fact))))
    with temporary_tables(spark):
        report = upkeep.apply_and_report(wh, landed(spark, keys), runs_at(spark, hours)).collect()
    expected = one_by_one(dict(staged), {key: staged[key] for key in in_fact}, keys, hours)
    assert sorted((r["run_id"], r["staging_changed"], r["fact_changed"]) for r in report) == expected
    assert {r["staging_write"] for r in report} == {"rewrite"}
    assert all((r["fact_write"] is None) == (r["fact_changed"] == 0) for r in report)
