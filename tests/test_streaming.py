"""Streamed cycles equal the batch jobs, across batch boundaries and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from deedflow.plans import pipeline
from deedflow.plans.reference import reference_sql
from deedflow.schema import FACT_COLUMNS
from deedflow.plans.staging import apply_runs
from deedflow.sources.tables import landed_rows, read_table
from deedflow.streaming import ingest, sales_volume

from tests.conftest import duck
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark


def land_by_run(source: str, pieces: int = 1) -> tuple[str, list[str]]:
    """Write the landed rows in start order, each run split into ``pieces`` files."""
    rows = pq.read_table(f"{source}/deal_rows.parquet")
    runs = pq.read_table(f"{source}/load_runs.parquet").to_pandas()
    order = runs.sort_values("started_at")["run_id"].tolist()
    present = set(rows.column("run_id").to_pylist())
    staging = tempfile.mkdtemp(prefix="run-landing-")
    files = []
    n = 0
    for run_id in (r for r in order if r in present):
        part = rows.filter(pc.equal(rows.column("run_id"), run_id))
        size = -(-part.num_rows // pieces)
        for j in range(pieces):
            piece = part.slice(j * size, size)
            if piece.num_rows == 0:
                continue
            path = os.path.join(staging, f"run-{n:06d}.parquet")
            pq.write_table(piece, path)
            os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
            files.append(path)
            n += 1
    return staging, files


def move_in(files, landing):
    for path in files:
        target = os.path.join(landing, os.path.basename(path))
        with open(path, "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        stat = os.stat(path)
        os.utime(target, (stat.st_atime, stat.st_mtime))


@pytest.fixture(scope="module")
def landed(sf0001):
    return land_by_run(sf0001)


def test_runs_split_across_batches_are_applied_whole(spark, sf0001):
    _, files = land_by_run(sf0001, pieces=2)
    landing = tempfile.mkdtemp(prefix="run-stream-")
    move_in(files, landing)
    wh = pipeline.seeded_warehouse(spark, sf0001, "stream-split")
    runs = read_table(spark, sf0001, "load_runs")
    ingest.run_ingest_stream(wh, ingest.landed_stream(spark, landing, files_per_batch=101), runs, f"{wh.root}/_cp", end_of_input=True)
    columns = list(FACT_COLUMNS)
    expected = rows_of_duck(duck(sf0001), reference_sql("fact_after_daily_cycle"), columns)
    assert_same_rows(rows_of_spark(wh.table("dds", "fct_deals"), columns), expected)
    ledger = {r["run_id"]: r for r in wh.table("stg", "load_ledger").collect()}
    landed_counts = {r[0]: r[1] for r in duck(sf0001).execute("SELECT run_id, count(*) FROM deal_rows GROUP BY 1").fetchall()}
    assert {k: v["rows_fetched"] for k, v in ledger.items()} == landed_counts


def test_stream_with_failure_and_restart_equals_batch(spark, sf0001, landed, monkeypatch):
    _, files = landed
    landing = tempfile.mkdtemp(prefix="run-stream-")
    wh = pipeline.seeded_warehouse(spark, sf0001, "stream-test")
    runs = read_table(spark, sf0001, "load_runs")
    checkpoint = f"{wh.root}/_checkpoint"
    third = len(files) // 3

    # First start: a third of the runs, several micro-batches.
    move_in(files[:third], landing)
    ingest.run_ingest_stream(wh, ingest.landed_stream(spark, landing, files_per_batch=70), runs, checkpoint)

    # Second start fails after loading staging in its first micro-batch.
    move_in(files[third:], landing)
    real_cycle = ingest.run_cycle

    def failing_cycle(w, batch, r):
        apply_runs(w, batch, r)
        raise RuntimeError("stop after the staging load")  # made up for the test: a crash mid-cycle

    monkeypatch.setattr(ingest, "run_cycle", failing_cycle)
    with pytest.raises(Exception):
        ingest.run_ingest_stream(wh, ingest.landed_stream(spark, landing, files_per_batch=70), runs, checkpoint)
    monkeypatch.setattr(ingest, "run_cycle", real_cycle)

    # Restart from the checkpoint and finish.
    ingest.run_ingest_stream(
        wh, ingest.landed_stream(spark, landing, files_per_batch=70), runs, checkpoint, end_of_input=True
    )

    batch_fact = pipeline.incremental_refresh(spark, sf0001)
    columns = list(FACT_COLUMNS)
    assert_same_rows(rows_of_spark(wh.table("dds", "fct_deals"), columns), rows_of_spark(batch_fact, columns))

    ledger = [r["run_id"] for r in wh.table("stg", "load_ledger").collect()]
    assert len(ledger) == len(set(ledger)) == len(files)

    expected = rows_of_duck(duck(sf0001), reference_sql("fact_after_daily_cycle"), columns)
    assert_same_rows(rows_of_spark(wh.table("dds", "fct_deals"), columns), expected)


def test_stream_dimensions_and_cursor_equal_batch(spark, sf0001, landed):
    _, files = landed
    landing = tempfile.mkdtemp(prefix="run-stream-")
    move_in(files, landing)
    wh = pipeline.seeded_warehouse(spark, sf0001, "stream-test-2")
    runs = read_table(spark, sf0001, "load_runs")
    ingest.run_ingest_stream(wh, ingest.landed_stream(spark, landing, files_per_batch=150), runs, f"{wh.root}/_cp", end_of_input=True)

    batch = pipeline.seeded_warehouse(spark, sf0001, "batch-test")
    pipeline.run_cycle(batch, landed_rows(spark, sf0001), runs)
    for layer, name in (("dds", "dm_areas"), ("dds", "dm_projects"), ("dds", "dm_property_types"), ("stg", "wf_settings")):
        cols = wh.table(layer, name).columns
        assert_same_rows(rows_of_spark(wh.table(layer, name), cols), rows_of_spark(batch.table(layer, name), cols))
    cols = ["transaction_number", "payload", "source_loaded_at", "ingestion_id"]
    assert_same_rows(rows_of_spark(wh.table("stg", "raw_deals"), cols), rows_of_spark(batch.table("stg", "raw_deals"), cols))


def test_streamed_daily_counts_survive_restart(spark, sf0001, landed):
    _, files = landed
    landing = tempfile.mkdtemp(prefix="run-stream-")
    root = tempfile.mkdtemp(prefix="run-counts-")
    half = len(files) // 2
    move_in(files[:half], landing)
    counts = sales_volume.day_key_counts(ingest.landed_stream(spark, landing, files_per_batch=100))
    sales_volume.run_counts_stream(counts, f"{root}/entries", f"{root}/_cp")
    move_in(files[half:], landing)
    counts = sales_volume.day_key_counts(ingest.landed_stream(spark, landing, files_per_batch=100))
    sales_volume.run_counts_stream(counts, f"{root}/entries", f"{root}/_cp")
    result = sales_volume.daily_from_entries(spark, f"{root}/entries")
    expected = rows_of_duck(duck(sf0001), reference_sql("distinct_deals_per_event_day"), ["event_day", "deals", "fetched_rows"])
    assert_same_rows(rows_of_spark(result, ["event_day", "deals", "fetched_rows"]), expected)


def test_run_landed_over_two_passes_loads_whole(spark, sf0001):
    rows = pq.read_table(f"{sf0001}/deal_rows.parquet")
    run_id = rows.column("run_id")[0].as_py()
    own = rows.filter(pc.equal(rows.column("run_id"), run_id))
    half = own.num_rows // 2
    landing = tempfile.mkdtemp(prefix="run-halves-")
    wh = pipeline.seeded_warehouse(spark, sf0001, "stream-halves")
    runs = read_table(spark, sf0001, "load_runs")
    pq.write_table(own.slice(0, half), f"{landing}/a.parquet")
    ingest.run_ingest_stream(wh, ingest.landed_stream(spark, landing), runs, f"{wh.root}/_cp")
    assert not wh.exists("stg", "load_ledger")
    pq.write_table(own.slice(half), f"{landing}/b.parquet")
    ingest.run_ingest_stream(wh, ingest.landed_stream(spark, landing), runs, f"{wh.root}/_cp", end_of_input=True)
    ledger = wh.table("stg", "load_ledger").collect()
    assert [(r["run_id"], r["rows_fetched"]) for r in ledger] == [(run_id, own.num_rows)]


def test_rows_of_a_run_that_is_listed_later_are_not_lost(spark, sf0001, landed):
    _, files = landed
    landing = tempfile.mkdtemp(prefix="run-unlisted-")
    wh = pipeline.seeded_warehouse(spark, sf0001, "stream-unlisted")
    runs = read_table(spark, sf0001, "load_runs")
    late = pq.read_table(files[-40]).column("run_id")[0].as_py()
    stream = lambda: ingest.landed_stream(spark, landing)
    move_in(files[:-20], landing)
    ingest.run_ingest_stream(wh, stream(), runs.where(f"run_id != {late}"), f"{wh.root}/_cp", end_of_input=True)
    assert late not in {r["run_id"] for r in wh.table("stg", "load_ledger").collect()}
    assert {r["run_id"] for r in wh.table("stg", ingest.PENDING).collect()} == {late}
    move_in(files[-20:], landing)
    ingest.run_ingest_stream(wh, stream(), runs, f"{wh.root}/_cp", end_of_input=True)
    assert {r["run_id"] for r in wh.table("stg", "load_ledger").collect()} == {
        r["run_id"] for r in landed_rows(spark, sf0001).select("run_id").distinct().collect()
    }


def test_landing_may_be_a_folder_of_part_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-parts-")
    for name in os.listdir(sf0001):
        os.symlink(f"{sf0001}/{name}", f"{folder}/{name}") if name != "deal_rows.parquet" else None
    spark.read.parquet(f"{sf0001}/deal_rows.parquet").repartition(3).write.parquet(f"{folder}/deal_rows.parquet")
    columns = ["event_day", "deals", "fetched_rows"]
    expected = rows_of_duck(duck(sf0001), reference_sql("distinct_deals_per_event_day"), columns)
    assert_same_rows(rows_of_spark(sales_volume.streaming_sales_volume(spark, folder), columns), expected)
    columns = list(FACT_COLUMNS)
    expected = rows_of_duck(duck(sf0001), reference_sql("fact_after_daily_cycle"), columns)
    assert_same_rows(rows_of_spark(ingest.streaming_ingest(spark, folder), columns), expected)


def test_streaming_ingest_job_equals_reference(spark, sf001):
    columns = list(FACT_COLUMNS)
    expected = rows_of_duck(duck(sf001), reference_sql("fact_after_daily_cycle"), columns)
    assert_same_rows(rows_of_spark(ingest.streaming_ingest(spark, sf001), columns), expected)
