"""Market figures of any period from stored daily summaries.

One row per day, area and transaction group holds exact sums and two mergeable
sketches: a HyperLogLog sketch of the projects and a quantile sketch of the
prices per square metre.  A report over any range of days merges these rows and
never reads the deals, so its cost grows with days and areas, not with deals.

Distinct projects are estimated within about 1 % (standard error), and the
median price lies within about half a percent of the middle rank.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.plans.marts import ratio
from deedflow.schema import SUM_DECIMAL
from deedflow.sources.tables import read_table
from deedflow.warehouse import Warehouse, job_warehouse

SUMMARIES = "daily_market"
PROJECT_SKETCH_SIZE = 14
PRICE_SKETCH_SIZE = 800

# From, to (both included) and transaction group; an empty group means all.
REPORTS = (
    (dt.date(2024, 1, 1), dt.date(2025, 12, 31), ""),
    (dt.date(2024, 1, 1), dt.date(2024, 3, 31), "Sales"),
    (dt.date(2024, 2, 10), dt.date(2024, 7, 19), "Sales"),
)


def daily_summaries_of(fact: DataFrame) -> DataFrame:
    """Sums and sketches per day, area and transaction group; a missing area or group is a value of its own."""
    price = F.when(F.col("actual_area") > 0, ratio(F.col("trans_value"), F.col("actual_area")))
    deals = fact.select(F.to_date("instance_date").alias("day"), "area_en", "group_en", "project_en", "trans_value", price.alias("price"))
    return deals.groupBy("day", "area_en", "group_en").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("trans_value").cast(SUM_DECIMAL).alias("total_value"),
        F.count("price").alias("priced_deals"),
        F.hll_sketch_agg("project_en", PROJECT_SKETCH_SIZE).alias("projects"),
        F.kll_sketch_agg_double("price", PRICE_SKETCH_SIZE).alias("prices"),
    )


def refresh_summaries(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Write ``cdm.daily_market`` anew, in order of the day, so that a report reads only its days."""
    return wh.commit("cdm", SUMMARIES, daily_summaries_of(fact).repartitionByRange("day").sortWithinPartitions("day"))


def period_figures(summaries: DataFrame, first: dt.date, last: dt.date, group: str = "") -> DataFrame:
    """Deals, value, distinct projects and median price per area from ``first`` to ``last``."""
    taken = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    if group:
        taken = taken.where(F.col("group_en") == group)
    merged = taken.groupBy("area_en").agg(
        F.sum("deals").alias("deals"),
        F.sum("total_value").cast(SUM_DECIMAL).alias("total_value"),
        F.hll_sketch_estimate(F.hll_union_agg("projects")).alias("approx_projects"),
        F.kll_merge_agg_double(F.when(F.col("priced_deals") > 0, F.col("prices"))).alias("prices"),
        F.sum("priced_deals").alias("priced_deals"),
    )
    return merged.select(
        F.lit(first).alias("date_from"), F.lit(last).alias("date_to"), F.lit(group).alias("group_filter"), "area_en", "deals", "total_value",
        "approx_projects", F.when(F.col("priced_deals") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5))).alias("approx_median"),
    )


def period_report(spark: SparkSession, source: str) -> DataFrame:
    """The figures of every period in ``REPORTS``, answered from freshly written daily summaries."""
    wh = job_warehouse(spark, "period-report", shared_layers=("cdm",))
    summaries = refresh_summaries(wh, read_table(spark, source, "fct_deals"))
    first, *others = (period_figures(summaries, *report) for report in REPORTS)
    for figures in others:
        first = first.unionByName(figures)
    return first
