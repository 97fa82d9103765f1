"""The daily cycle as a stream over landed export rows.

Landed rows are read with Structured Streaming's file source and a declared
schema.  Each micro-batch runs the batch cycle on its rows: validate every
run, upsert staging, refresh the fact and the dimensions.  Runs arrive in
start order, so every run of a batch but the latest-started one is complete;
the latest run's rows are held back in ``stg.stream_pending`` and applied
once a later run has arrived, so a run whose files straddle a batch boundary or
two passes of the stream is never half applied.  Rows may also land before the
list of runs names their run: they wait there too, with all runs numbered after
it, so that runs still apply in start order.  Only a caller who knows that no
more files will come asks for the last run too.

Progress lives in the checkpoint (files already consumed) and in the
warehouse's load ledger (runs already applied), so a restart neither loses
nor reapplies runs.  There is no watermark: an old run or event time always
loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.plans.pipeline import run_cycle, seeded_warehouse
from deedflow.schema import LANDED_SCHEMA
from deedflow.sources.tables import read_table, table_path
from deedflow.warehouse import Warehouse


def landed_stream(
    spark: SparkSession,
    landing: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    schema: T.StructType | str = LANDED_SCHEMA,
) -> DataFrame:
    """Parquet files landed in the folder ``landing``, export rows by default, as a stream with a declared schema.

    ``landing`` may also be one Parquet file; Spark streams folders only, so its
    folder is read for files of that name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(landing)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(path):
        landing, file_glob = path.getParent().toString(), path.getName()
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


PENDING = "stream_pending"


def held_rows(wh: Warehouse, before_batch: int | None, table: str = PENDING) -> DataFrame | None:
    """Rows held back in ``stg.<table>`` by the last batch before ``before_batch`` (all batches if None)."""
    if not wh.exists("stg", table):
        return None
    pending = wh.table("stg", table)
    if before_batch is not None:
        pending = pending.where(F.col("held_by") < before_batch)
    tag = pending.agg(F.max("held_by")).first()[0]
    return None if tag is None else pending.where(F.col("held_by") == tag)


def _first_run_to_hold(rows: DataFrame, runs: DataFrame) -> int | None:
    """The latest run of ``rows``, or the first one that ``runs`` doesn't list, if that is smaller.

    Run numbers increase with the start, so this run and all after it wait.
    """
    present = rows.select("run_id").distinct().join(runs.select("run_id", "started_at"), on="run_id", how="left")
    latest, unlisted = present.agg(
        F.max_by("run_id", F.when(F.col("started_at").isNotNull(), F.struct("started_at", "run_id"))),
        F.min(F.when(F.col("started_at").isNull(), F.col("run_id"))),
    ).first()
    return min((run for run in (latest, unlisted) if run is not None), default=None)


def apply_stream_batch(wh: Warehouse, batch: DataFrame, batch_id: int, runs: DataFrame) -> None:
    """Apply the complete runs of a micro-batch and hold back the others.

    The held rows are stored tagged with this batch id, beside the rows this
    batch took over from the batch before; a replay of the same batch
    therefore reads exactly what its first attempt read, and the ledger
    skips runs that attempt already loaded.
    """
    carried = held_rows(wh, batch_id)
    rows = batch if carried is None else carried.drop("held_by").unionByName(batch)
    rows = rows.persist()
    try:
        first_held = _first_run_to_hold(rows, runs)
        if first_held is None:
            return
        complete = rows.where(F.col("run_id") < F.lit(first_held))
        if not complete.isEmpty():
            run_cycle(wh, complete, runs)
        held = rows.where(F.col("run_id") >= F.lit(first_held)).withColumn("held_by", F.lit(batch_id).cast("bigint"))
        keep = held if carried is None else carried.unionByName(held)
        wh.commit("stg", PENDING, keep)
    finally:
        rows.unpersist()


def flush_pending(wh: Warehouse, runs: DataFrame) -> None:
    """Apply the listed runs still held back once the stream has consumed its input."""
    held = held_rows(wh, None)
    if held is None:
        return
    run_cycle(wh, held.drop("held_by"), runs)
    wh.commit("stg", PENDING, held.join(runs.select("run_id"), on="run_id", how="left_anti").select(*held.columns))


def run_ingest_stream(
    wh: Warehouse, stream: DataFrame, runs: DataFrame, checkpoint: str, end_of_input: bool = False
) -> None:
    """Consume every file available now, one micro-batch at a time, and stop.

    A batch that fails is not marked done in the checkpoint; the next start
    runs it again, and the ledger and the fact's mark skip what it already
    wrote.  The latest run stays held back for the next pass, which may bring the
    rest of it; ``end_of_input`` says that nothing more will come, and applies it.
    Rows of runs that ``runs`` doesn't list wait for a pass that brings a longer list.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            apply_stream_batch(wh, batch, batch_id, runs)

    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if end_of_input:
        flush_pending(wh, runs)


def streaming_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Run the daily cycle as a stream over the folder's landed rows.

    The folder's staging, fact, dimension and state tables are the starting
    point; ``deal_rows`` files are the stream.  Returns the final fact.
    """
    wh = seeded_warehouse(spark, source, "streaming-ingest")
    stream = landed_stream(spark, table_path(source, "deal_rows"))
    run_ingest_stream(wh, stream, read_table(spark, source, "load_runs"), f"{wh.root}/_checkpoint", end_of_input=True)
    return wh.table("dds", "fct_deals")
