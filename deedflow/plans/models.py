"""The typed layer: ``dds.fct_deals`` and the three dimensions.

The fact is refreshed incrementally: only staging rows loaded strictly after
the fact's newest load time (its high-water mark) are typed, and they replace
or add fact rows by transaction number.  An empty fact takes every staging
row, so the mark never stalls.  Dimensions are rebuilt from all of staging
and replace whole key groups of the stored table: a dimension key names a
group of tuples, not one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.functions.jsontext import pack_json
from deedflow.functions.text import utc_wall_clock, with_null_tokens_mapped
from deedflow.operators.latest import last_per_key
from deedflow.operators.merge import bounded_broadcast, replace_groups
from deedflow.operators.typing import all_dimension_rows, dimension_rows, typed_fact
from deedflow.operators.validate import is_invalid_row
from deedflow.plans.staging import MAX_BROADCAST_RUNS, STAGING, seed
from deedflow.schema import DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA, KEY, SOURCE_COLUMNS
from deedflow.sources.tables import landed_rows, payload_table, read_table
from deedflow.warehouse import Warehouse, job_warehouse, materialise

FACT = "fct_deals"
# Table property holding the fact's high-water mark (ISO text, '' when empty).
MARK = "deedflow.high_water_mark"


def high_water_mark(fact: DataFrame):
    """The fact's newest load time, or None when the fact is empty."""
    return fact.agg(F.max("source_loaded_at")).first()[0]


def rows_after_mark(staging: DataFrame, mark) -> DataFrame:
    """Staging rows loaded strictly after ``mark``; all rows when it is None.

    On staging versions that carry ``load_micros`` the same condition is also
    stated on that integer copy, which Parquet uses to skip row groups.
    """
    if mark is None:
        return staging
    newer = F.col("source_loaded_at") > F.lit(mark).cast("timestamp_ntz")
    if "load_micros" in staging.columns:
        mark_micros = (mark - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        newer = (F.col("load_micros") > F.lit(mark_micros)) & newer
    return staging.where(newer)


def refresh_fact(wh: Warehouse) -> DataFrame:
    """Type the staging rows newer than the fact's mark and merge them into ``dds.fct_deals``.

    The typed rows are stored first: a value that does not cast fails there,
    and the table stays as it was.  The mark is kept as a table property, so a
    refresh does not scan the whole fact for it; it is recorded after the merge,
    so a stop in between leaves an older mark and the next refresh merges those
    rows again, with the same result.
    """
    if not wh.exists("dds", FACT):
        wh.commit("dds", FACT, wh.spark.createDataFrame([], FACT_SCHEMA))
    recorded = wh.property("dds", FACT, MARK)
    if recorded is None:
        mark = high_water_mark(wh.table("dds", FACT))
    else:
        mark = dt.datetime.fromisoformat(recorded) if recorded else None
    delta = wh.prepare("dds", FACT, typed_fact(rows_after_mark(wh.table("stg", STAGING), mark)))
    newest = [m for m in (mark, delta.agg(F.max("source_loaded_at")).first()[0]) if m is not None]
    fact = wh.merge("dds", FACT, delta, "transaction_number", lambda rows: rows.select(*FACT_COLUMNS))
    wh.set_property("dds", FACT, MARK, max(newest).isoformat() if newest else "")
    return fact.select(*FACT_COLUMNS)


def refresh_dimensions(wh: Warehouse) -> dict[str, DataFrame]:
    """Replace the key groups of every dimension found in staging.

    Staging is read once, for the distinct rows of all dimensions.
    """
    found = materialise(all_dimension_rows(wh.table("stg", STAGING)), "dimension-rows")
    out = {}
    for name, columns in DIMENSIONS.items():
        fresh = found.where(F.col("dimension") == name).select(*[F.col("fields")[k].alias(c) for k, c in enumerate(columns)])
        if wh.exists("dds", name):
            fresh = replace_groups(wh.table("dds", name).select(*columns), fresh, columns[0])
        out[name] = wh.commit("dds", name, fresh)
    return out


# ---------------------------------------------------------------- jobs


def fact_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Refresh the fact from the input folder's staging and fact tables."""
    wh = job_warehouse(spark, "fact-refresh")
    seed(wh, source, {STAGING: "stg", FACT: "dds"})
    return refresh_fact(wh)


def fact_full_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the fact from the whole staging table and replace it."""
    wh = job_warehouse(spark, "fact-full-refresh")
    written = wh.commit("dds", FACT, typed_fact(payload_table(spark, source)))
    mark = high_water_mark(written)
    wh.set_property("dds", FACT, MARK, "" if mark is None else mark.isoformat())
    return written


def incremental_filter(spark: SparkSession, source: str) -> DataFrame:
    """Staging rows that the next fact refresh must process."""
    mark = high_water_mark(read_table(spark, source, FACT))
    return rows_after_mark(read_table(spark, source, STAGING), mark).select(
        "id", "transaction_number", "source_loaded_at"
    )


def high_water_mark_report(spark: SparkSession, source: str) -> DataFrame:
    """One row: the fact's newest load time (null when empty) and its size."""
    return read_table(spark, source, FACT).agg(
        F.max("source_loaded_at").cast("timestamp_ntz").alias("mark"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def _dimension_build(spark: SparkSession, source: str, name: str) -> DataFrame:
    wh = job_warehouse(spark, f"{name}-build")
    return wh.commit("dds", name, dimension_rows(payload_table(spark, source), name))


def _dimension_refresh(spark: SparkSession, source: str, name: str) -> DataFrame:
    wh = job_warehouse(spark, f"{name}-refresh")
    columns = DIMENSIONS[name]
    fresh = materialise(dimension_rows(payload_table(spark, source), name), name)
    merged = replace_groups(read_table(spark, source, name).select(*columns), fresh, columns[0])
    return wh.commit("dds", name, merged)


def dim_areas(spark: SparkSession, source: str) -> DataFrame:
    """Full build of the area dimension from staging."""
    return _dimension_build(spark, source, "dm_areas")


def dim_projects(spark: SparkSession, source: str) -> DataFrame:
    """Full build of the project dimension from staging."""
    return _dimension_build(spark, source, "dm_projects")


def dim_property_types(spark: SparkSession, source: str) -> DataFrame:
    """Full build of the property-type dimension from staging."""
    return _dimension_build(spark, source, "dm_property_types")


def dim_areas_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Incremental area dimension: replace every area found in staging."""
    return _dimension_refresh(spark, source, "dm_areas")


def dim_projects_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Incremental project dimension: replace every project found in staging."""
    return _dimension_refresh(spark, source, "dm_projects")


def dim_property_types_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Incremental property-type dimension: replace every type found in staging."""
    return _dimension_refresh(spark, source, "dm_property_types")


def fact_history(spark: SparkSession, source: str) -> DataFrame:
    """Every version of each deal with the time from which, and until which, it was valid.

    The first version is the staged one.  Each loaded run adds a version where
    its row differs from the newest one in any typed column.  Writes
    ``dds.fct_deals_history``.
    """
    landed = landed_rows(spark, source)
    rejected = is_invalid_row(landed).groupBy("run_id").agg(F.bool_or("_invalid").alias("rejected"))
    runs = read_table(spark, source, "load_runs").join(rejected, on="run_id").where(~F.col("rejected"))
    runs = materialise(runs.select("run_id", "started_at"), "loaded-runs")
    rows = with_null_tokens_mapped(landed).join(bounded_broadcast(runs, MAX_BROADCAST_RUNS), on="run_id")
    fetched = last_per_key(rows, ["run_id", KEY], ["page_no", "row_no"]).select(
        F.col(KEY).alias("transaction_number"),
        pack_json(SOURCE_COLUMNS).alias("payload"),
        utc_wall_clock(F.col("started_at")).alias("source_loaded_at"),
        F.format_string("1-%020d", F.col("run_id")).alias("ingestion_id"),
    )
    staged = payload_table(spark, source).select(
        "transaction_number", "payload", "source_loaded_at", F.lit("0").alias("ingestion_id")
    )
    values = [c for c in FACT_COLUMNS if c not in ("transaction_number", "source_loaded_at", "ingestion_id")]
    # The staged row comes first, whatever its load time; runs follow in start order, then by number.
    in_order = Window.partitionBy("transaction_number").orderBy(F.col("ingestion_id") != "0", "source_loaded_at", "ingestion_id")
    typed = typed_fact(staged.unionByName(fetched)).withColumn("_values", F.struct(*values))
    before = F.lag("_values").over(in_order)
    versions = typed.withColumn("_new", F.row_number().over(in_order) == 1).withColumn("_before", before)
    versions = versions.where(F.col("_new") | ~F.col("_values").eqNullSafe(F.col("_before")))
    history = versions.select(
        "transaction_number",
        F.row_number().over(in_order).alias("version"),
        F.col("source_loaded_at").alias("valid_from"),
        F.lead("source_loaded_at").over(in_order).alias("valid_to"),
        *values,
    )
    return job_warehouse(spark, "fact-history").commit("dds", "fct_deals_history", history)
