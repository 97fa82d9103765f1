"""The daily cycle: load landed runs into staging, then refresh the models.

Each step writes its tables as new versions and swaps them in atomically; a
step that fails leaves every table as it was before that step.  Steps that
completed stay, and running the cycle again finishes the work (the ledger
skips runs already loaded and the fact's mark skips rows already merged).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedflow.plans.cdm import refresh_marts
from deedflow.plans.models import FACT, refresh_dimensions, refresh_fact
from deedflow.plans.pages import advance_page_cursor, apply_pages
from deedflow.plans.staging import STAGING, apply_runs, seed
from deedflow.plans.state import SETTINGS_TABLE
from deedflow.schema import DIMENSIONS
from deedflow.sources.tables import landed_rows, read_table
from deedflow.warehouse import Warehouse, job_warehouse


def run_cycle(wh: Warehouse, landed_raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply pending runs, refresh the fact and the dimensions; return the fact."""
    apply_runs(wh, landed_raw, runs, for_fact=True)
    fact = refresh_fact(wh)
    refresh_dimensions(wh)
    return fact


def seeded_warehouse(spark: SparkSession, source: str, label: str) -> Warehouse:
    """A job warehouse whose current tables are the input folder's tables."""
    wh = job_warehouse(spark, label)
    tables = {STAGING: "stg", SETTINGS_TABLE: "stg", FACT: "dds"}
    tables.update({name: "dds" for name in DIMENSIONS})
    seed(wh, source, tables)
    return wh


def incremental_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Entry job of the daily cycle over the input folder; returns the fact."""
    wh = seeded_warehouse(spark, source, "incremental-refresh")
    return run_cycle(wh, landed_rows(spark, source), read_table(spark, source, "load_runs"))


def first_load(spark: SparkSession, source: str) -> DataFrame:
    """Build a whole warehouse from nothing but the export pages; returns the fact.

    Creates the tables that are missing, loads every page into staging, and
    derives the fact, the dimensions and the dashboard marts.
    """
    wh = job_warehouse(spark, "first-load", shared_layers=("cdm",))
    return build_from_pages(wh, read_table(spark, source, "feed_pages"))


def build_from_pages(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Load ``pages`` and derive every table of an empty warehouse from them; returns the fact."""
    requests = apply_pages(wh, pages, for_fact=True)
    fact = refresh_fact(wh)
    refresh_dimensions(wh)
    refresh_marts(wh, fact)
    advance_page_cursor(wh, requests)
    return fact
