"""Stored intermediate tables of long jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deedflow.warehouse import new_job_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to shared storage and read back, with its shuffle files released.

    Later steps start from the written table, so a lost executor costs no more
    than the step at hand.  Spark deletes the shuffle files of a finished step
    when the driver collects its garbage, which a driver with a large heap may
    not do for hours; asking for it keeps the disks free for the next step.
    """
    path = f"{new_job_root(df.sparkSession, label)}/data"
    df.write.option("compression", "zstd").parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    written.stored_at = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete tables made by ``stored`` once everything built from them is stored too."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
