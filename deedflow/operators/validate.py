"""Row and run validation of landed export rows.

A landed row is invalid when its transaction number is missing or its event
time is unreadable.  One invalid row rejects its whole run, so runs are
checked with a single aggregation before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.text import is_readable_event_time, null_if_token
from deedflow.schema import EVENT_TIME, KEY

ROW_ID = ("run_id", "page_no", "row_no")


def violation_reasons(df: DataFrame) -> DataFrame:
    """Adds ``_reasons``: one ``(reason, raw_value)`` struct per failed check.

    ``df`` holds landed rows as fetched (null tokens not yet mapped), so the
    raw event-time text is reported exactly as landed.
    """
    key = null_if_token(F.col(KEY))
    when_ = null_if_token(F.col(EVENT_TIME))
    missing = F.when(
        key.isNull(), F.struct(F.lit("missing_key").alias("reason"), F.lit(None).cast("string").alias("raw_value"))
    )
    bad = F.when(
        ~is_readable_event_time(when_),
        F.struct(F.lit("bad_date").alias("reason"), F.col(EVENT_TIME).alias("raw_value")),
    )
    return df.withColumn("_reasons", F.array_compact(F.array(missing, bad)))


def row_violations(landed_raw: DataFrame) -> DataFrame:
    """One row per failed check per landed row: run, page, row, reason, raw value."""
    return (
        violation_reasons(landed_raw)
        .select(*ROW_ID, F.explode("_reasons").alias("v"))
        .select(*ROW_ID, F.col("v.reason").alias("reason"), F.col("v.raw_value").alias("raw_value"))
    )


def is_invalid_row(landed_raw: DataFrame) -> DataFrame:
    """Adds a boolean ``_invalid`` column to landed rows as fetched."""
    return violation_reasons(landed_raw).withColumn("_invalid", F.size("_reasons") > 0).drop("_reasons")


def run_status(landed_raw: DataFrame) -> DataFrame:
    """Per run with landed rows: rows fetched, distinct keys and rejection.

    A partial (map-side) aggregation, so a run holding most rows does not
    land in one task before it is reduced.
    """
    flagged = is_invalid_row(landed_raw).withColumn("_key", null_if_token(F.col(KEY)))
    return flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_fetched"),
        F.bool_or("_invalid").alias("rejected"),
    )
