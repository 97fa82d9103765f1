"""Upkeep of a long-lived warehouse: what loads changed, and the storage that they leave behind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.functions.text import utc_wall_clock
from deedflow.plans.models import FACT, high_water_mark, refresh_fact
from deedflow.plans.pipeline import run_cycle, seeded_warehouse
from deedflow.plans.staging import STAGING, apply_runs
from deedflow.plans.state import SETTINGS_TABLE
from deedflow.schema import DIMENSIONS, KEY
from deedflow.sources.tables import landed_rows, read_table
from deedflow.warehouse import Warehouse, materialise, temporary_tables

# Each table's layer and name, with the name that reports give it.
REPORTED = {
    ("stg", STAGING): "stg.raw_deals",
    ("stg", SETTINGS_TABLE): "stg.srv_wf_settings",
    ("dds", FACT): "dds.fct_deals",
    **{("dds", name): f"dds.{name}" for name in DIMENSIONS},
}


def clean_up_report(wh: Warehouse, retention: dt.timedelta) -> DataFrame:
    """Delete outdated versions; per table, its rows and the storage it took before and takes now."""
    before = {table: wh.table_bytes(*table) for table in REPORTED}
    wh.clean_up(retention)
    rows = [(name, wh.table(*table).count(), before[table], wh.table_bytes(*table)) for table, name in REPORTED.items()]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint, bytes_before bigint, bytes_after bigint")


def warehouse_cleanup(spark: SparkSession, source: str, retention: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Run the daily cycle, then delete its intermediate tables and the versions that it replaced."""
    wh = seeded_warehouse(spark, source, "clean-up")
    with temporary_tables(spark):
        run_cycle(wh, landed_rows(spark, source), read_table(spark, source, "load_runs"))
    return clean_up_report(wh, retention)


def apply_and_report(wh: Warehouse, landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Load all pending runs and refresh the fact once; per run, what loading run by run would have changed.

    A fact refresh takes staging rows newer than its mark.  After the first run
    these are that run's rows and any older staged rows that the fact lacked;
    after each later run, the run's own rows, if it started after all before it.
    """
    mark = high_water_mark(wh.table("dds", FACT)) if wh.exists("dds", FACT) else None
    staged = wh.table("stg", STAGING).select("transaction_number", "source_loaded_at") if wh.exists("stg", STAGING) else None
    status = apply_runs(wh, landed, runs, for_fact=True)
    refresh_fact(wh)

    loaded = status.where(~F.col("rejected")).select("run_id", utc_wall_clock(F.col("started_at")).alias("loaded_at"))
    keys = landed.join(loaded, on="run_id").groupBy("run_id", "loaded_at").agg(F.count_distinct(KEY).alias("staging_changed"))
    keys = materialise(keys, "keys-per-run")
    first = keys.orderBy("loaded_at", "run_id").first()
    lacking, newest = 0, mark
    if first is not None and staged is not None:
        replaced = landed.where(F.col("run_id") == first["run_id"]).select(F.col(KEY).alias("transaction_number"))
        older = staged.join(replaced, on="transaction_number", how="left_anti")
        if mark is not None:
            older = older.where(F.col("source_loaded_at") > F.lit(mark).cast("timestamp_ntz"))
        lacking, taken = older.agg(F.count(F.lit(1)), F.max("source_loaded_at")).first()
        newest = max((m for m in (mark, taken) if m is not None), default=None)

    # One row per run: the window is small, however large the runs are.
    in_order = Window.orderBy("loaded_at", "run_id")
    is_first = F.row_number().over(in_order) == 1
    known = F.when(is_first, F.lit(mark).cast("timestamp_ntz")).otherwise(F.lit(newest).cast("timestamp_ntz"))
    earlier = F.max("loaded_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    is_newer = F.coalesce(F.col("loaded_at") > F.greatest(known, earlier), F.lit(True))
    own = F.when(is_newer, F.col("staging_changed")).otherwise(0)
    changed = (own + F.when(is_first, F.lit(lacking)).otherwise(0)).cast("bigint")
    report = keys.select("run_id", "staging_changed", changed.alias("fact_changed"))
    return report.select(
        "*",
        F.lit(wh.last_merge.get(("stg", STAGING))).cast("string").alias("staging_write"),
        F.when(F.col("fact_changed") > 0, F.lit(wh.last_merge.get(("dds", FACT)))).cast("string").alias("fact_write"),
    )


def staging_changes_report(spark: SparkSession, source: str) -> DataFrame:
    """Per loaded run, the staging and fact rows it changed, and whether they were laid over the tables or rewrote them."""
    wh = seeded_warehouse(spark, source, "staging-changes")
    return apply_and_report(wh, landed_rows(spark, source), read_table(spark, source, "load_runs"))
