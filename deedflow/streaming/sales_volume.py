"""Distinct deals and fetched rows per event day, maintained from a stream.

The streaming aggregation keeps one state entry per (event day, transaction)
with its row count; Spark's checkpointed state store makes the counts
exactly-once across restarts.  Each attempt of a micro-batch writes its
updated entries to a fresh folder under its batch id; a batch replayed after
a stop writes the same entries again, and readers take one newest count per
entry, so replays never double count.  An attempt that dies mid-write leaves
only temporary files, which readers skip.  No watermark is set: a row weeks
late still counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.text import event_clock, with_null_tokens_mapped
from deedflow.operators.latest import last_per_key
from deedflow.schema import EVENT_TIME, KEY
from deedflow.sources.tables import table_path
from deedflow.streaming.ingest import landed_stream
from deedflow.warehouse import new_job_root

ENTRY_SCHEMA = "batch_id bigint, event_day date, transaction_number string, fetched_rows bigint"


def day_key_counts(landed: DataFrame) -> DataFrame:
    """Streaming counts per (event day, transaction) of valid landed rows."""
    rows = with_null_tokens_mapped(landed).withColumn("event_day", F.to_date(event_clock(F.col(EVENT_TIME))))
    valid = rows.where(F.col(KEY).isNotNull() & F.col("event_day").isNotNull())
    return valid.groupBy("event_day", F.col(KEY).alias("transaction_number")).agg(
        F.count(F.lit(1)).alias("fetched_rows")
    )


def run_counts_stream(counts: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Consume all available input, writing updated entries per batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(
            f"{sink}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        )

    (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def daily_from_entries(spark: SparkSession, sink: str) -> DataFrame:
    """Per event day: distinct deals and rows, from the newest entry counts."""
    entries = spark.read.schema(ENTRY_SCHEMA).parquet(f"{sink}/batch=*/attempt=*")
    newest = last_per_key(entries, ["event_day", "transaction_number"], ["batch_id"])
    return newest.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("fetched_rows").cast("bigint").alias("fetched_rows")
    )


def streaming_sales_volume(spark: SparkSession, source: str) -> DataFrame:
    """Stream the folder's landed rows and return the per-day deal counts."""
    root = new_job_root(spark, "streaming-sales-volume")
    counts = day_key_counts(landed_stream(spark, table_path(source, "deal_rows")))
    run_counts_stream(counts, f"{root}/entries", f"{root}/_checkpoint")
    return daily_from_entries(spark, f"{root}/entries")
