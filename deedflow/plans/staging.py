"""Staging loads: landed export rows into ``stg.raw_deals``.

A load run fetched one export day; its rows are landed in ``deal_rows``.  A
run is applied all or nothing: one row without a transaction number or with
an unreadable event time rejects it.  For every transaction, the row that
arrives last wins, runs in start order and rows in fetch order within a run,
and it wholly replaces the staged row, whose id stays.

Applying runs one by one in start order has the same result as this single
set-based job: per key, the row with the greatest (run start, page, row)
among valid pending runs replaces the staged row.  So a catch-up over months
of runs is one shuffle by key instead of a loop of per-run jobs.

Every applied run is recorded in ``stg.load_ledger`` and its failing rows in
``stg.quarantine``; a rerun skips runs already in the ledger.  Tables are
written as new versions and swapped in atomically: staging, quarantine, cursor
and, last, the ledger, so a stop at any point is repaired by running the job again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.jsontext import pack_json
from deedflow.functions.text import page_uuid, utc_wall_clock, with_null_tokens_mapped
from deedflow.operators.latest import last_wide_row_per_key
from deedflow.operators.merge import MAX_BROADCAST_KEYS, bounded_broadcast, fits_broadcast, max_id, with_known_ids
from deedflow.operators.typing import DIMENSION_KEYS, if_typed, load_micros, typed_fact, with_staging_extras
from deedflow.operators.validate import row_violations
from deedflow.plans.state import SETTINGS_TABLE, cursor_text, set_document_field
from deedflow.schema import CURSOR_FIELD, KEY, LOAD_WORKFLOW_KEY, SETTINGS_SCHEMA, SOURCE_COLUMNS, STAGING_SCHEMA
from deedflow.sources.tables import landed_rows, landed_values, read_table, table_path
from deedflow.warehouse import Warehouse, job_warehouse, materialise

STAGING = "raw_deals"
# Table property holding an upper bound of the staging ids.
ID_CEILING = "deedflow.id_ceiling"
LEDGER = "load_ledger"
QUARANTINE = "quarantine"
CLEAN_LANDING = "deal_rows_clean"

# Load runs are one per day and trigger; the per-run status table joined to
# the landed rows stays far below this bound and is broadcast.
MAX_BROADCAST_RUNS = 200_000

STAGING_COLUMNS = STAGING_SCHEMA.fieldNames()
# Columns of stored staging versions: the five staging columns and two
# derived ones (see ``upsert_staging``).
STAGED_COLUMNS = STAGING_COLUMNS + ["load_micros", "attrs"]


def seed(wh: Warehouse, source: str, names: dict[str, str]) -> None:
    """Make the input folder's tables the warehouse's current versions."""
    for name, layer in names.items():
        wh.attach(layer, name, table_path(source, name))


def pending_run_status(wh: Warehouse, landed_raw: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Status and failing rows of each landed run not yet in the ledger.

    Rows are validated once: the failing rows are stored (they are few), and
    a run is rejected when it has any.  Returns ``(status, violations)``;
    status has run_id, target_day, started_at, run_trigger, rows_fetched and
    rejected, one row per run, and is stored as ``stg.load_plan``, which
    cuts the lineage to the landed rows.
    """
    violations = materialise(row_violations(landed_raw), "violations")
    failing = violations.groupBy("run_id").agg(F.lit(True).alias("rejected"))
    counts = landed_raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_fetched"))
    status = (
        counts.join(failing, on="run_id", how="left")
        .withColumn("rejected", F.coalesce(F.col("rejected"), F.lit(False)))
        .join(
            bounded_broadcast(runs.select("run_id", "target_day", "started_at", "run_trigger"), MAX_BROADCAST_RUNS),
            on="run_id",
        )
    )
    if wh.exists("stg", LEDGER):
        status = status.join(wh.table("stg", LEDGER).select("run_id"), on="run_id", how="left_anti")
    status = wh.commit("stg", "load_plan", status)
    pending = violations.join(bounded_broadcast(status.select("run_id"), MAX_BROADCAST_RUNS), on="run_id", how="left_semi")
    return status, pending


def staging_batch(landed_raw: DataFrame, loaded_runs: DataFrame, for_fact: bool = False) -> DataFrame:
    """The winning row of every key over the given valid runs, as staging rows.

    ``loaded_runs`` has run_id and started_at.  The payload holds the 22
    source columns as text or JSON null; the load time is the run's start as
    UTC wall clock; the ingestion id is shared by the rows of one page.
    ``for_fact`` fails the job that stores the batch if the fact can't take a value.
    """
    landed = with_null_tokens_mapped(landed_raw)
    valid = landed.join(
        bounded_broadcast(loaded_runs.select("run_id", "started_at"), MAX_BROADCAST_RUNS), on="run_id"
    )
    winners = last_wide_row_per_key(valid, KEY, ["started_at", "run_id", "page_no", "row_no"])
    loaded_at = utc_wall_clock(F.col("started_at"))
    payload = pack_json(SOURCE_COLUMNS)
    return winners.select(
        F.col(KEY).alias("transaction_number"),
        (if_typed(payload) if for_fact else payload).alias("payload"),
        loaded_at.alias("source_loaded_at"),
        page_uuid(F.lit("deal_rows"), F.col("run_id"), F.col("page_no")).alias("ingestion_id"),
        load_micros(loaded_at).alias("load_micros"),
        F.struct(*[F.col(k) for k in DIMENSION_KEYS]).alias("attrs"),
    )


def numbered_rows(
    target: DataFrame, batch: DataFrame, top: int, most_rows: int = 0, store: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``batch`` stored with the ids of known transactions, and ids above ``top`` for new ones.

    A large batch, already dealt by transaction number when its winning rows were
    found, gets its ids on the way, so it is shuffled and written only once.
    ``most_rows``, where known, is at least its number of rows; if that is many, its
    winning rows needn't be found twice, first to be counted and then to be stored.
    ``store`` writes the result and reads it back, by default as an intermediate table.
    """
    key = "transaction_number"
    few = most_rows <= MAX_BROADCAST_KEYS and fits_broadcast(batch.select(key))
    if few:
        batch = materialise(batch, "staging-batch")
    numbered = with_known_ids(target, batch, key, top, few=few)
    return materialise(numbered, "staged-rows") if store is None else store(numbered)


def upsert_staging(wh: Warehouse, batch: DataFrame, for_fact: bool = False, most_rows: int = 0) -> DataFrame:
    """Upsert staging rows by transaction number; a known transaction keeps its id.

    A small batch is laid over the table without rewriting it.  Whole new
    versions are written sorted by load time within each file, with the
    derived ``load_micros`` and ``attrs`` columns, so that the fact refresh
    reads only the newest row groups and dimension builds skip the payloads.
    ``for_fact`` types the batch first, so a value that the fact can't take
    fails the job before staging changes.  ``most_rows`` is as in :func:`numbered_rows`.
    """
    target = wh.table("stg", STAGING)
    known = wh.property("stg", STAGING, ID_CEILING)
    top = int(known) if known is not None else max_id(target)
    rows = with_staging_extras(batch).select(*STAGED_COLUMNS[1:])
    fresh = numbered_rows(target, rows, top, most_rows, lambda numbered: wh.prepare("stg", STAGING, numbered))
    if for_fact:
        typed_fact(fresh).write.format("noop").mode("overwrite").save()
    # Recorded before the rows are merged: a stop in between leaves a ceiling that is too high, which only makes gaps.
    wh.set_property("stg", STAGING, ID_CEILING, str(max(top, fresh.agg(F.max("id")).first()[0] or 0)))

    def arranged(rows: DataFrame) -> DataFrame:
        # Derived columns come after the sort, which then holds narrower rows.
        return with_staging_extras(rows.sortWithinPartitions("source_loaded_at")).select(*STAGED_COLUMNS)

    return wh.merge("stg", STAGING, fresh, "transaction_number", arranged)


def _record_runs(wh: Warehouse, name: str, rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Replace what table ``stg.<name>`` says about ``runs`` by ``rows``."""
    if wh.exists("stg", name):
        others = wh.table("stg", name).join(runs.select("run_id"), on="run_id", how="left_anti")
        rows = others.unionByName(rows)
    return wh.commit("stg", name, rows)


def advance_load_cursor(wh: Warehouse, loaded: DataFrame) -> DataFrame:
    """Set the load workflow's cursor to the day of the last run that loaded rows.

    The cursor records the day just loaded, not the largest day: a backfill
    moves it back.  With no such run the document is unchanged.
    """
    last = (
        loaded.where(F.col("rows_fetched") > 0)
        .agg(F.max_by("target_day", F.struct("started_at", "run_id")).alias("day"))
        .where(F.col("day").isNotNull())
        .select(cursor_text(F.col("day")).alias("value"))
    )
    settings = set_document_field(wh.table("stg", SETTINGS_TABLE), LOAD_WORKFLOW_KEY, CURSOR_FIELD, last)
    return wh.commit("stg", SETTINGS_TABLE, settings)


def apply_runs(wh: Warehouse, landed_raw: DataFrame, runs: DataFrame, for_fact: bool = False) -> DataFrame:
    """Apply every pending landed run to staging, in start order, all or nothing.

    Tables that are absent are created first.  ``for_fact`` also types the new
    rows as the fact will, while they are stored for the merge: a value that does
    not cast fails there and changes no table.

    Staging is written first and the ledger last.  A stop anywhere in between
    leaves the runs pending, and the next call applies them again with the same
    result.  Returns the status of the runs handled (loaded or rejected).
    """
    init_tables(wh)
    status, violations = pending_run_status(wh, landed_raw, runs)
    loaded = status.where(~F.col("rejected"))
    fetched = loaded.agg(F.sum("rows_fetched")).first()[0]
    if fetched is not None:
        upsert_staging(wh, staging_batch(landed_raw, loaded, for_fact), most_rows=fetched)
    _record_runs(wh, QUARANTINE, violations, status)
    advance_load_cursor(wh, loaded)
    record_handled(wh, status)
    return status


def record_handled(wh: Warehouse, status: DataFrame) -> None:
    """Enter handled runs, loaded or rejected, in the ledger, so that no later load applies them again."""
    columns = ["run_id", "target_day", "started_at", "run_trigger", "rows_fetched"]
    _record_runs(wh, LEDGER, status.select(*columns, (~F.col("rejected")).alias("loaded")), status)


def init_tables(wh: Warehouse) -> None:
    """Create the staging layer and its two tables if they are absent.

    Running it again keeps the data.  Parquet does not enforce uniqueness of
    ``transaction_number``, ``workflow_key`` or the ids; the loads keep it.
    """
    wh.ensure_layer("stg")
    wh.create_if_absent("stg", STAGING, STAGING_SCHEMA)
    wh.create_if_absent("stg", SETTINGS_TABLE, SETTINGS_SCHEMA)


def staging_warehouse(spark: SparkSession, source: str, label: str) -> Warehouse:
    wh = job_warehouse(spark, label)
    seed(wh, source, {STAGING: "stg", SETTINGS_TABLE: "stg"})
    return wh


def find_run(spark: SparkSession, source: str, trigger: str, day: dt.date) -> int | None:
    """The id of the run with the given trigger and target day, if any."""
    row = (
        read_table(spark, source, "load_runs")
        .where((F.col("run_trigger") == trigger) & (F.col("target_day") == F.lit(day)))
        .orderBy("started_at")
        .select("run_id")
        .first()
    )
    return None if row is None else int(row[0])


# ---------------------------------------------------------------- jobs


def daily_load(
    spark: SparkSession, source: str, day: dt.date = dt.date(2025, 3, 14), trigger: str = "schedule"
) -> DataFrame:
    """Load one landed run into staging and advance the cursor.

    The run is the one with the given trigger and target day.  If it holds
    an invalid row, staging and cursor stay as they were.
    """
    wh = staging_warehouse(spark, source, "daily-load")
    run_id = find_run(spark, source, trigger, day)
    if run_id is not None:
        landed = landed_rows(spark, source).where(F.col("run_id") == F.lit(run_id))
        apply_runs(wh, landed, read_table(spark, source, "load_runs"))
    return wh.table("stg", STAGING).select(*STAGING_COLUMNS)


def catch_up_load(spark: SparkSession, source: str) -> DataFrame:
    """Apply every landed run to staging in start order; return staging."""
    wh = staging_warehouse(spark, source, "catch-up")
    apply_runs(wh, landed_rows(spark, source), read_table(spark, source, "load_runs"))
    return wh.table("stg", STAGING).select(*STAGING_COLUMNS)


def advance_cursor(spark: SparkSession, source: str) -> DataFrame:
    """Catch up staging, then return the workflow state with the new cursor."""
    wh = staging_warehouse(spark, source, "advance-cursor")
    apply_runs(wh, landed_rows(spark, source), read_table(spark, source, "load_runs"))
    return wh.table("stg", SETTINGS_TABLE)


def validate_rows(spark: SparkSession, source: str) -> DataFrame:
    """Failed checks of every landed row; quarantine them and record rejected runs.

    Writes ``stg.quarantine`` (the failing rows) and ``stg.rejected_runs``.
    """
    wh = job_warehouse(spark, "validate")
    landed = landed_rows(spark, source)
    violations = wh.commit("stg", QUARANTINE, row_violations(landed))
    rejected = violations.groupBy("run_id").agg(F.count(F.lit(1)).alias("failed_checks"))
    wh.commit("stg", "rejected_runs", rejected)
    return violations


def pack_payload(spark: SparkSession, source: str) -> DataFrame:
    """Each landed row as one JSON object of source text beside its key."""
    return landed_values(spark, source).select(
        "run_id",
        "page_no",
        "row_no",
        F.col(KEY).alias("transaction_number"),
        pack_json(SOURCE_COLUMNS).alias("payload"),
    )


def load_count(spark: SparkSession, source: str) -> DataFrame:
    """Rows fetched per load run, before de-duplication; 0 for empty runs.

    Runs are listed from the first run that landed any rows onwards.
    """
    runs = read_table(spark, source, "load_runs")
    counts = landed_rows(spark, source).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_fetched"))
    first = counts.join(runs, on="run_id").agg(F.min("started_at")).first()[0]
    listed = runs if first is None else runs.where(F.col("started_at") >= F.lit(first))
    if first is None:
        listed = runs.limit(0)
    return listed.join(counts, on="run_id", how="left").select(
        "run_id",
        "target_day",
        "run_trigger",
        F.coalesce(F.col("rows_fetched"), F.lit(0)).cast("bigint").alias("rows_fetched"),
    )


def dedupe_landed_rows(spark: SparkSession, source: str) -> DataFrame:
    """Drop pages that were landed twice: one copy per (run, page, row).

    Copies are identical, so any copy may stay.  ``dropDuplicates`` combines
    copies map-side before the shuffle.  Writes ``stg.deal_rows_clean``.
    """
    wh = job_warehouse(spark, "dedupe-landing")
    clean = landed_rows(spark, source).dropDuplicates(["run_id", "page_no", "row_no"])
    return wh.commit("stg", CLEAN_LANDING, clean)
