"""Consumer marts: dashboard tables in the ``cdm`` database.

Each mart is written as a new version and swapped in with one catalog
update, so a dashboard reads either the old or the new table, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedflow.plans.marts import (
    price_per_sqm_of,
    property_type_mix_of,
    sales_volume_of,
    top_areas_of,
    top_projects_of,
)
from deedflow.sources.tables import read_table
from deedflow.warehouse import Warehouse, job_warehouse

MARTS = {
    "sales_volume": sales_volume_of,
    "top_areas": top_areas_of,
    "property_type_mix": property_type_mix_of,
    "price_per_sqm": price_per_sqm_of,
    "top_projects": top_projects_of,
}


def refresh_marts(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Rewrite every mart from ``fact``; one row per table with its row count."""
    wh.ensure_layer("cdm")
    counts = []
    for name, build in MARTS.items():
        written = wh.commit("cdm", name, build(fact))
        counts.append((wh.display_name("cdm", name), written.count()))
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


def cdm_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Refresh the five dashboard marts in database ``cdm`` from the fact."""
    wh = job_warehouse(spark, "cdm-refresh", shared_layers=("cdm",))
    return refresh_marts(wh, read_table(spark, source, "fct_deals"))
