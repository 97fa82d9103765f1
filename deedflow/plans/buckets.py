"""Staging in hash buckets: a load rewrites only the buckets that hold its keys.

``stg.raw_deals_buckets`` is partitioned by a checksum of the transaction number.
Loads write with Spark's dynamic partition overwrite, which replaces the folders
of the buckets in the result, deletes their old files and leaves all other
buckets as they are.  Should a load stop while its buckets change places, running
it again completes them with the same rows.

This layout suits tables that most loads touch in few buckets.  For small changes
all over a table, ``Warehouse.merge`` writes less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.functions.text import null_if_token
from deedflow.operators.merge import bounded_broadcast, max_id, without_keys
from deedflow.plans.staging import MAX_BROADCAST_RUNS, STAGING_COLUMNS, numbered_rows, pending_run_status, record_handled, staging_batch
from deedflow.schema import KEY
from deedflow.sources.tables import landed_rows, read_table
from deedflow.warehouse import COMPRESSION, Warehouse, job_warehouse, materialise

BUCKETED = "raw_deals_buckets"
BUCKETS = 256


def bucket_of(key: Column) -> Column:
    """CRC-32 of the key's UTF-8 bytes, modulo the number of buckets."""
    return (F.crc32(key.cast("binary")) % BUCKETS).cast("int")


def lay_out(wh: Warehouse, staging: DataFrame) -> None:
    """Write all of ``staging`` in buckets, as the first version of the table."""
    rows = staging.select(*STAGING_COLUMNS).withColumn("bucket", bucket_of(F.col("transaction_number")))
    wh.ensure_layer("stg")
    writer = rows.repartition("bucket").write.partitionBy("bucket").format("parquet").option("compression", COMPRESSION)
    writer.saveAsTable(wh.qualified("stg", BUCKETED))


def changes_by_run(known: DataFrame, landed: DataFrame, loaded_runs: DataFrame) -> DataFrame:
    """``(run_id, started_at, transaction_number, is_new)`` for every key that each loaded run has.

    A key is new in its first run unless ``known(transaction_number)`` has it.
    """
    runs = bounded_broadcast(loaded_runs.select("run_id", "started_at"), MAX_BROADCAST_RUNS)
    keys = landed.select("run_id", null_if_token(F.col(KEY)).alias("transaction_number")).join(runs, on="run_id").distinct()
    first = F.row_number().over(Window.partitionBy("transaction_number").orderBy("started_at", "run_id")) == 1
    known = known.select("transaction_number", F.lit(True).alias("known"))
    marked = keys.withColumn("first", first).join(known, on="transaction_number", how="left")
    return marked.select("run_id", "started_at", "transaction_number", (F.col("first") & F.col("known").isNull()).alias("is_new"))


def load_into_buckets(wh: Warehouse, landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply all pending runs, each whole or not at all; one row for each run and bucket that it touched."""
    status, _ = pending_run_status(wh, landed, runs)
    loaded = status.where(~F.col("rejected"))
    stored = wh.spark.table(wh.qualified("stg", BUCKETED))

    keys = changes_by_run(stored, landed, loaded).withColumn("bucket", bucket_of(F.col("transaction_number")))
    touched = keys.groupBy("run_id", "started_at", "bucket").agg(
        F.count_if("is_new").alias("inserted"), F.count_if(~F.col("is_new")).alias("updated")
    )
    before = stored.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows_before"))
    so_far = Window.partitionBy("bucket").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    rows_after = F.coalesce("rows_before", F.lit(0)) + F.sum("inserted").over(so_far)
    report = touched.join(before, on="bucket", how="left").select("run_id", "bucket", "inserted", "updated", rows_after.alias("rows_after"))
    report = materialise(report, "bucket-report")

    fresh = numbered_rows(stored, staging_batch(landed, loaded).select(*STAGING_COLUMNS[1:]), max_id(stored))
    fresh = fresh.withColumn("bucket", bucket_of(F.col("transaction_number")))
    changed = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
    if changed:
        kept = without_keys(stored.where(F.col("bucket").isin(changed)), fresh.select("transaction_number"), "transaction_number")
        # Kept rows are stored first: the table can't be read and replaced in one go. All are written by path, as
        # insertInto takes no overwrite mode for one write and would replace the untouched buckets too.
        rows = materialise(kept.select(*stored.columns), "kept-rows").unionByName(fresh)
        writer = rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").option("compression", COMPRESSION)
        writer.option("partitionOverwriteMode", "dynamic").parquet(wh.location("stg", BUCKETED))
        # The catalog lists a table's partitions: buckets that were empty so far are new to it.
        wh.spark.catalog.recoverPartitions(wh.qualified("stg", BUCKETED))
        wh.spark.catalog.refreshTable(wh.qualified("stg", BUCKETED))
    changes = wh.commit("stg", "bucket_changes", report)
    record_handled(wh, status)
    return changes


def staging_partition_plan(spark: SparkSession, source: str) -> DataFrame:
    """Load all landed runs into bucketed staging; what each of them changed in which bucket."""
    wh = job_warehouse(spark, "staging-buckets")
    lay_out(wh, read_table(spark, source, "raw_deals"))
    return load_into_buckets(wh, landed_rows(spark, source), read_table(spark, source, "load_runs"))
