"""Audits and reports over landings, staging and the models.

They answer operational questions: what a load would change, which rows are
rejected, which keys arrive late or repeat, how stored tables drift from a
rebuild, and where the export's text is inconsistent.  All are set-based
Spark jobs; none replays runs one by one.
"""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.functions.jsontext import payload_entries
from deedflow.functions.text import (
    DECIMAL_TEXT_PATTERN,
    INTEGER_TEXT_PATTERN,
    event_clock,
    is_readable_event_time,
    request_day_text,
    with_null_tokens_mapped,
)
from deedflow.operators.latest import last_per_key
from deedflow.operators.merge import bounded_broadcast
from deedflow.operators.typing import dimension_rows, typed_fact
from deedflow.operators.validate import is_invalid_row
from deedflow.plans.staging import MAX_BROADCAST_RUNS, find_run
from deedflow.plans.state import cursor_text
from deedflow.schema import DIMENSIONS, EVENT_TIME, FACT_COLUMNS, KEY, LOAD_WORKFLOW_KEY, SOURCE_COLUMNS
from deedflow.sources.tables import landed_rows, landed_values, read_table
from deedflow.warehouse import job_warehouse, materialise

# The functions of this module run inside Python workers; ship them with each
# task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- landings


def source_filter(
    spark: SparkSession,
    source: str,
    day: dt.date = dt.date(2025, 6, 15),
    filters: dict[str, str] | None = None,
) -> DataFrame:
    """Landed rows of one event day that match the non-blank equality filters.

    Filters apply to the export's filter fields (group, off-plan, freehold,
    area, usage, property type); a blank or missing filter means no filter,
    and null cells never match.
    """
    filters = {"USAGE_EN": "Residential", "GROUP_EN": "", "IS_OFFPLAN_EN": "", "IS_FREE_HOLD_EN": "",
               "AREA_EN": "", "PROP_TYPE_EN": ""} if filters is None else filters
    # Plain comparisons of the raw columns reach the scan; an event time starts with its day.
    rows = landed_rows(spark, source).where(F.col(EVENT_TIME).startswith(day.isoformat()))
    for column, value in filters.items():
        if value:
            rows = rows.where(F.col(column) == F.lit(value))
    rows = with_null_tokens_mapped(rows)
    wanted = F.to_date(event_clock(F.col(EVENT_TIME))) == F.lit(day)
    for column, value in filters.items():
        if value:
            wanted = wanted & F.col(column).isNotNull()
    return rows.where(F.coalesce(wanted, F.lit(False))).select(
        "run_id", "page_no", "row_no", KEY, EVENT_TIME
    )


def ordered_page(
    spark: SparkSession,
    source: str,
    day: dt.date = dt.date(2025, 6, 16),
    trigger: str = "schedule",
    take: int = 1000,
    skip: int = 0,
) -> DataFrame:
    """One page of a run's rows in ascending event time, as served with take/skip.

    ``orderBy().offset().limit()`` keeps only the first ``skip + take`` rows
    of each partition before merging, so a large run is never sorted whole
    in one task.
    """
    run_id = find_run(spark, source, trigger, day)
    rows = landed_values(spark, source).where(F.col("run_id") == F.lit(run_id if run_id is not None else -1))
    clock = event_clock(F.col(EVENT_TIME))
    order = [F.col("_clock").asc(), F.col(KEY).asc_nulls_first(), F.col("page_no").asc(), F.col("row_no").asc()]
    page = (
        rows.withColumn("_clock", clock)
        .where(F.col("_clock").isNotNull())
        .orderBy(*order)
        .offset(skip)
        .limit(take)
    )
    position = (F.row_number().over(Window.orderBy(*order)) - 1 + skip).cast("int")
    return page.select(position.alias("position"), "run_id", "page_no", "row_no", KEY, EVENT_TIME)


def fact_cast_check(spark: SparkSession, source: str) -> DataFrame:
    """Landed cells that the fact build would reject, one row per cell."""
    rows = landed_values(spark, source)

    def check(column: str, ok: Column) -> Column:
        return F.when(
            F.col(column).isNotNull() & ~ok,
            F.struct(F.lit(column).alias("column_name"), F.col(column).alias("raw_value")),
        )

    checks = [check(c, F.col(c).rlike(DECIMAL_TEXT_PATTERN)) for c in ("TRANS_VALUE", "ACTUAL_AREA", "PROCEDURE_AREA")]
    checks += [check(c, F.col(c).rlike(INTEGER_TEXT_PATTERN)) for c in ("TOTAL_BUYER", "TOTAL_SELLER")]
    checks.append(check(EVENT_TIME, is_readable_event_time(F.col(EVENT_TIME))))
    return rows.select("run_id", "page_no", "row_no", F.explode(F.array_compact(F.array(*checks))).alias("c")).select(
        "run_id", "page_no", "row_no", "c.column_name", "c.raw_value"
    )


def approx_daily_distinct_keys(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Rows fetched per load day, exact, and distinct transactions, estimated."""
    return (
        landed_values(spark, source)
        .groupBy("load_day")
        .agg(F.count(F.lit(1)).alias("fetched_rows"), F.approx_count_distinct(KEY, rsd).alias("approx_keys"))
    )


def duplicate_keys_report(spark: SparkSession, source: str) -> DataFrame:
    """Keys fetched more than once within a run, with versions and the winner."""
    rows = landed_values(spark, source).where(F.col(KEY).isNotNull())
    # Few keys repeat: find them on narrow columns, and compare whole rows of those only.
    repeated = rows.groupBy("run_id", KEY).agg(
        F.count(F.lit(1)).alias("fetched_rows"), F.max(F.struct("page_no", "row_no")).alias("_winner")
    ).where(F.col("fetched_rows") > 1)
    versions = (
        rows.join(repeated.select("run_id", KEY), on=["run_id", KEY], how="left_semi")
        .groupBy("run_id", KEY)
        .agg(F.count_distinct(F.struct(*SOURCE_COLUMNS)).alias("versions"))
    )
    return repeated.join(versions, on=["run_id", KEY]).select(
        "run_id",
        F.col(KEY).alias("transaction_number"),
        "fetched_rows",
        "versions",
        F.col("_winner.page_no").alias("winner_page_no"),
        F.col("_winner.row_no").alias("winner_row_no"),
    )


@F.pandas_udf(T.StringType())
def _area_normal_form(names: pd.Series) -> pd.Series:
    return names.map(lambda s: " ".join(unicodedata.normalize("NFC", s).lower().split()))


def area_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Area spellings that differ only by case or white space.

    Spellings are counted first, so the normal form is computed once per
    distinct spelling rather than per row.
    """
    spellings = (
        landed_values(spark, source)
        .where(F.col("AREA_EN").isNotNull())
        .groupBy(F.col("AREA_EN").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("fetched_rows"))
        .withColumn("normal_form", _area_normal_form(F.col("spelling")))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
    return spellings.withColumn("_n", variants).where(F.col("_n") > 1).select("normal_form", "spelling", "fetched_rows")


# ---------------------------------------------------------------- runs


def _ordered_runs(spark: SparkSession, source: str) -> DataFrame:
    """Per landed run: start, target day, trigger, rows fetched and validity.

    One row per run, written once to the scratch folder, so the size check
    before broadcasting it and every later join read the stored rows
    instead of aggregating the landed rows again.
    """
    flagged = is_invalid_row(landed_rows(spark, source))
    status = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_fetched"), (~F.bool_or("_invalid")).alias("loaded")
    )
    runs = read_table(spark, source, "load_runs").select("run_id", "target_day", "started_at", "run_trigger")
    return materialise(status.join(bounded_broadcast(runs, MAX_BROADCAST_RUNS), on="run_id"), "run-status")


def cursor_timeline(spark: SparkSession, source: str) -> DataFrame:
    """The saved load cursor after each landed run, in start order."""
    runs = _ordered_runs(spark, source)
    settings = read_table(spark, source, "wf_settings")
    start = settings.where(F.col("workflow_key") == LOAD_WORKFLOW_KEY).select(
        F.try_to_date(F.substring(F.get_json_object("workflow_settings", "$.last_loaded_ts"), 1, 10), "yyyy-MM-dd").alias(
            "_start"
        )
    ).first()
    initial = start["_start"] if start is not None else None
    so_far = Window.orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    cursor = F.last(F.when(F.col("loaded"), F.col("target_day")), ignorenulls=True).over(so_far)
    return runs.select(
        "run_id", "started_at", "loaded", F.coalesce(cursor, F.lit(initial).cast("date")).alias("cursor_day")
    )


def _entries_of_landed() -> Column:
    """Sorted (key, text) entries of the 22 source columns of a landed row."""
    return F.array_sort(F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).alias("value")) for c in SOURCE_COLUMNS]))


def _run_versions(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Winning entries per (loaded run, key) with the entries held just before.

    The previous version of a key is its winner in the latest earlier loaded
    run, else its staging row.  The window is partitioned by key and holds
    one row per run that fetched the key, so it stays small for every key.
    """
    runs = _ordered_runs(spark, source)
    landed = with_null_tokens_mapped(landed_rows(spark, source))
    loaded = landed.join(bounded_broadcast(runs.where("loaded").select("run_id", "started_at"), MAX_BROADCAST_RUNS), on="run_id")
    winners = last_per_key(loaded, ["run_id", KEY], ["page_no", "row_no"]).select(
        "run_id", "started_at", F.col(KEY).alias("transaction_number"), _entries_of_landed().alias("new_entries")
    )
    # Only payloads of fetched keys are parsed.
    fetched = landed.select(F.col(KEY).alias("transaction_number")).distinct()
    staged = read_table(spark, source, "raw_deals").join(fetched, on="transaction_number", how="left_semi").select(
        "transaction_number", F.array_sort(payload_entries(F.col("payload"))).alias("staged_entries")
    )
    by_key = Window.partitionBy("transaction_number").orderBy("started_at", "run_id")
    versions = (
        winners.join(staged, on="transaction_number", how="left")
        .withColumn("_earlier", F.lag("new_entries").over(by_key))
        .withColumn("_had_earlier", F.lag("run_id").over(by_key).isNotNull())
        .select(
            "run_id",
            "transaction_number",
            "new_entries",
            F.when(F.col("_had_earlier"), F.col("_earlier")).otherwise(F.col("staged_entries")).alias("old_entries"),
            (F.col("_had_earlier") | F.col("staged_entries").isNotNull()).alias("held"),
        )
    )
    return runs, versions


def run_upsert_stats(spark: SparkSession, source: str) -> DataFrame:
    """How the staging upsert treats each landed run: inserts, updates, no-ops."""
    runs, versions = _run_versions(spark, source)
    same = F.to_json("old_entries") == F.to_json("new_entries")
    per_run = versions.groupBy("run_id").agg(
        F.count_if(~F.col("held")).alias("inserted"),
        F.count_if(F.col("held") & ~same).alias("updated"),
        F.count_if(F.col("held") & same).alias("unchanged"),
    )
    keys = (
        landed_values(spark, source)
        .groupBy("run_id")
        .agg(F.count_distinct(KEY).alias("distinct_keys"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        runs.join(keys, on="run_id", how="left")
        .join(per_run, on="run_id", how="left")
        .select(
            "run_id",
            "started_at",
            "loaded",
            F.col("rows_fetched").cast("bigint").alias("rows_fetched"),
            F.coalesce("distinct_keys", zero).alias("distinct_keys"),
            *[
                F.when(F.col("loaded"), F.coalesce(F.col(c), zero)).otherwise(zero).alias(c)
                for c in ("inserted", "updated", "unchanged")
            ],
        )
    )


def update_diff(spark: SparkSession, source: str) -> DataFrame:
    """Field-by-field changes each loaded run made to transactions already held."""
    _, versions = _run_versions(spark, source)
    held = versions.where("held").select(
        "run_id",
        "transaction_number",
        F.map_from_entries("old_entries").alias("_old"),
        F.map_from_entries("new_entries").alias("_new"),
    )
    fields = held.select(
        "run_id",
        "transaction_number",
        "_old",
        "_new",
        F.explode(F.array_union(F.map_keys("_old"), F.map_keys("_new"))).alias("field"),
    )
    return fields.select(
        "run_id",
        "transaction_number",
        "field",
        F.col("_old")[F.col("field")].alias("old_value"),
        F.col("_new")[F.col("field")].alias("new_value"),
    ).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def late_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Per backfill or manual rerun: keys no earlier fetch of the day and no staging row had."""
    runs = read_table(spark, source, "load_runs").select("run_id", "target_day", "started_at", "run_trigger")
    keys = (
        landed_values(spark, source)
        .where(F.col(KEY).isNotNull())
        .select("run_id", F.col(KEY).alias("transaction_number"))
        .distinct()
        .join(bounded_broadcast(runs, MAX_BROADCAST_RUNS), on="run_id")
    )
    first_seen = keys.groupBy("target_day", "transaction_number").agg(F.min("started_at").alias("_first"))
    staged = read_table(spark, source, "raw_deals").select("transaction_number", F.lit(True).alias("_staged"))
    classified = (
        keys.join(first_seen, on=["target_day", "transaction_number"])
        .join(staged, on="transaction_number", how="left")
        .withColumn("_late", (F.col("started_at") == F.col("_first")) & F.col("_staged").isNull())
    )
    per_run = classified.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetched_keys"), F.count_if("_late").alias("late_keys")
    )
    reruns = (
        landed_rows(spark, source)
        .select("run_id")
        .distinct()
        .join(bounded_broadcast(runs.where(F.col("run_trigger").isin("backfill", "manual")), MAX_BROADCAST_RUNS), on="run_id")
    )
    zero = F.lit(0).cast("bigint")
    return reruns.join(per_run, on="run_id", how="left").select(
        "run_id",
        "target_day",
        "started_at",
        F.coalesce("fetched_keys", zero).alias("fetched_keys"),
        F.coalesce("late_keys", zero).alias("late_keys"),
    )


# ---------------------------------------------------------------- models


def fact_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Transactions where the stored fact and a full rebuild disagree."""
    stored = read_table(spark, source, "fct_deals").select(*FACT_COLUMNS)
    rebuilt = typed_fact(read_table(spark, source, "raw_deals"))
    compared = [c for c in FACT_COLUMNS if c != "transaction_number"]
    s = stored.select("transaction_number", F.struct(*compared).alias("s"), F.lit(True).alias("_in_s"))
    b = rebuilt.select("transaction_number", F.struct(*compared).alias("b"), F.lit(True).alias("_in_b"))
    joined = s.join(b, on="transaction_number", how="full")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in compared])
    )
    status = (
        F.when(F.col("_in_b").isNull(), F.lit("extra"))
        .when(F.col("_in_s").isNull(), F.lit("missing"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    return joined.select(
        "transaction_number",
        status.alias("status"),
        F.when(status == "changed", F.concat_ws(",", diffs)).alias("changed_columns"),
    ).where(F.col("status").isNotNull())


def dim_drift(spark: SparkSession, source: str) -> DataFrame:
    """Stale and missing tuples of each stored dimension against a rebuild."""
    staging = read_table(spark, source, "raw_deals")
    parts = []
    for name, columns in DIMENSIONS.items():
        stored = read_table(spark, source, name).select(*columns)
        rebuilt = dimension_rows(staging, name)
        for rows, status in ((stored.subtract(rebuilt), "stale"), (rebuilt.subtract(stored), "missing")):
            parts.append(
                rows.select(
                    F.lit(name).alias("dimension"),
                    F.col(columns[0]).alias("key_value"),
                    F.to_json(F.array(*columns)).alias("tuple"),
                    F.lit(status).alias("status"),
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dim_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Dimension keys that carry several tuples."""
    parts = []
    for name, columns in DIMENSIONS.items():
        parts.append(
            read_table(spark, source, name)
            .groupBy(F.col(columns[0]).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("tuples"))
            .where(F.col("tuples") > 1)
            .select(F.lit(name).alias("dimension"), "key_value", "tuples")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Null count per fact column, in one pass over the fact."""
    fact = read_table(spark, source, "fct_deals")
    counts = fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_COLUMNS],
    )
    return counts.unpivot("total_rows", list(FACT_COLUMNS), "column_name", "null_rows").select(
        "column_name", "total_rows", "null_rows"
    )


__all__ = [
    "source_filter",
    "ordered_page",
    "fact_cast_check",
    "approx_daily_distinct_keys",
    "duplicate_keys_report",
    "area_name_variants",
    "cursor_timeline",
    "run_upsert_stats",
    "update_diff",
    "late_arrivals",
    "fact_reconciliation",
    "dim_drift",
    "dim_key_conflicts",
    "null_profile",
]


def reload_plan(spark: SparkSession, source: str) -> DataFrame:
    """Days that no load has brought into staging, with the request that would fetch each again.

    A run settles its day unless it landed an invalid row.  Runs from before the
    first landed one are in staging already.
    """
    invalid = is_invalid_row(landed_rows(spark, source)).groupBy("run_id").agg(F.bool_or("_invalid").alias("rejected"))
    runs = read_table(spark, source, "load_runs").select("run_id", "target_day")
    days = runs.join(invalid, on="run_id", how="left").groupBy(F.col("target_day").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.bool_or(~F.coalesce("rejected", F.lit(False))).alias("settled")
    )
    calendar = runs.agg(F.min("target_day").alias("first"), F.max("target_day").alias("last")).where("first is not null")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    return (
        calendar.join(days, on="day", how="left")
        .where(~F.coalesce("settled", F.lit(False)))
        .select(
            "day",
            F.when(F.col("runs").isNull(), "never_run").otherwise("rejected").alias("reason"),
            F.coalesce("runs", F.lit(0)).cast("bigint").alias("rejected_runs"),
            request_day_text(F.col("day")).alias("request_date"),
            cursor_text(F.col("day")).alias("cursor_value"),
        )
    )


def area_spelling_repair(spark: SparkSession, source: str) -> DataFrame:
    """Every deal's area with the spelling that most deals of the place carry.

    Writes ``cdm.fct_deals_repaired``, the fact with agreed area names.
    """
    fact = read_table(spark, source, "fct_deals")
    spellings = fact.where(F.col("area_en").isNotNull()).groupBy("area_en").agg(F.count(F.lit(1)).alias("n"))
    spellings = spellings.withColumn("place", _area_normal_form(F.col("area_en")))
    # The most frequent spelling, the first in order on a tie.
    best = Window.partitionBy("place").orderBy(F.col("n").desc(), "area_en")
    agreed = spellings.select("area_en", F.first("area_en").over(best).alias("agreed_area_en"))
    deals = fact.join(bounded_broadcast(materialise(agreed, "area-spellings"), MAX_BROADCAST_RUNS), on="area_en", how="left")
    wh = job_warehouse(spark, "area-repair", shared_layers=("cdm",))
    repaired = [F.coalesce("agreed_area_en", c).alias(c) if c == "area_en" else F.col(c) for c in fact.columns]
    wh.commit("cdm", "fct_deals_repaired", deals.select(*repaired))
    return deals.where(F.col("area_en").isNotNull()).select("transaction_number", "area_en", "agreed_area_en")
