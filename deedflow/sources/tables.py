"""Readers for the warehouse's input tables.

Input tables are Parquet data named ``<name>.parquet`` under one folder: the
landed export rows, the load runs, raw feed pages and the current state of
the staging, fact, dimension and workflow-state tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedflow.functions.text import with_null_tokens_mapped
from deedflow.operators.merge import spread_for_cpu
from deedflow.schema import LANDED_SCHEMA


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One input table of the folder ``source``."""
    return spark.read.parquet(table_path(source, name))


def landed_rows(spark: SparkSession, source: str) -> DataFrame:
    """Landed export rows exactly as fetched (null tokens still as text)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path(source, "deal_rows"))


def payload_table(spark: SparkSession, source: str) -> DataFrame:
    """The staging table spread over all cores, for jobs that parse every payload."""
    return spread_for_cpu(read_table(spark, source, "raw_deals"))


def landed_values(spark: SparkSession, source: str) -> DataFrame:
    """Landed export rows with null tokens mapped to null."""
    return with_null_tokens_mapped(landed_rows(spark, source))
