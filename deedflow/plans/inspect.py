"""Views and profiles of the staging payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.jsontext import payload_entries
from deedflow.sources.tables import payload_table, read_table

STAGING_VIEW = "stg_raw_deals"


def staging_view(spark: SparkSession, source: str, view_name: str = STAGING_VIEW) -> DataFrame:
    """Register the staging view (payload as parsed JSON) and read it back.

    The view holds the payload as a ``VARIANT``; invalid JSON fails on read,
    and a key repeated within one object keeps its last value (this needs
    ``spark.sql.variant.allowDuplicateKeys``, which the job turns on).  The
    returned DataFrame renders the payload as JSON text for plain-column
    consumers.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staging = read_table(spark, source, "raw_deals")
    staging.select(
        "id",
        "transaction_number",
        F.parse_json("payload").alias("payload"),
        "source_loaded_at",
        "ingestion_id",
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name).select(
        "id", "transaction_number", F.to_json("payload").alias("payload"), "source_loaded_at", "ingestion_id"
    )


def payload_long(staging: DataFrame) -> DataFrame:
    """One row per staging row and top-level payload key, value as text."""
    return staging.select(
        "id", "source_loaded_at", F.inline(payload_entries(F.col("payload")))
    ).withColumnRenamed("key", "field").withColumnRenamed("value", "value_text")


def payload_fields(spark: SparkSession, source: str) -> DataFrame:
    """Every top-level payload field of staging as text, in long form."""
    return payload_long(payload_table(spark, source)).select("id", "field", "value_text")


def payload_key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Which payload keys staging rows carry, how often non-null, and when."""
    return (
        payload_long(payload_table(spark, source))
        .groupBy("field")
        .agg(
            F.count(F.lit(1)).alias("rows_with_key"),
            F.count("value_text").alias("rows_non_null"),
            F.min("source_loaded_at").alias("first_loaded_at"),
            F.max("source_loaded_at").alias("last_loaded_at"),
        )
    )
