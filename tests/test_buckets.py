"""Staging in hash buckets against the plain load, and the files it leaves alone."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import pytest
from deedflow.plans import buckets, staging
from deedflow.sources.tables import landed_rows, read_table
from deedflow.warehouse import job_warehouse

from tests.helpers import assert_same_rows, rows_of_spark


def files(spark, wh) -> dict[int, set]:
    found: dict[int, set] = {}
    for path in spark.table(wh.qualified("stg", buckets.BUCKETED)).inputFiles():
        folder, name = path.split("/")[-2:]
        found.setdefault(int(folder.split("=")[1]), set()).add(name)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_buckets_hold_what_a_plain_load_gives(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    wh = job_warehouse(spark, "buckets-test")
    before = read_table(spark, source, "raw_deals")
    buckets.lay_out(wh, before)
    runs = read_table(spark, source, "load_runs")
    report = buckets.load_into_buckets(wh, landed_rows(spark, source), runs).collect()
    columns = staging.STAGING_COLUMNS[1:]
    stored = spark.table(wh.qualified("stg", buckets.BUCKETED))
    assert_same_rows(rows_of_spark(stored, columns), rows_of_spark(staging.catch_up_load(spark, source), columns))

    starts = {r["run_id"]: r["started_at"] for r in runs.collect()}
    last = {r["bucket"]: r["rows_after"] for r in sorted(report, key=lambda r: (starts[r["run_id"]], r["run_id"]))}
    sizes = Counter(zlib.crc32(r[0].encode()) % 256 for r in stored.select("transaction_number").collect())
    assert last == {b: sizes[b] for b in last}
    assert all(r["inserted"] + r["updated"] > 0 for r in report)
    assert sum(r["inserted"] for r in report) == stored.count() - before.count()


def test_untouched_buckets_keep_their_files(spark, sf0001):
    wh = job_warehouse(spark, "buckets-files")
    buckets.lay_out(wh, read_table(spark, sf0001, "raw_deals"))
    before = files(spark, wh)
    landed, runs = landed_rows(spark, sf0001), read_table(spark, sf0001, "load_runs")
    run = landed.groupBy("run_id").count().orderBy("count", "run_id").first()["run_id"]
    report = buckets.load_into_buckets(wh, landed.where(f"run_id = {run}"), runs).collect()
    spark.catalog.refreshTable(wh.qualified("stg", buckets.BUCKETED))
    after = files(spark, wh)
    touched = {r["bucket"] for r in report}
    assert 0 < len(touched) < 50
    assert {b for b in after if after[b] != before.get(b)} == touched
