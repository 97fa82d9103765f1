"""Market analytics over the typed fact, for dashboards and reports.

Every mart is a grouped aggregation that Spark computes partially on each
map task before the shuffle, so one very large area or project only adds
one partial row per task.  Windows and top-k steps run on the aggregated
rows, whose number is bounded by the groups (areas, months, projects), not
by the number of deals.  Sums stay exact decimals; ratios are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.operators.merge import MAX_BROADCAST_KEYS, bounded_broadcast
from deedflow.operators.quantiles import group_quantiles
from deedflow.schema import SUM_DECIMAL
from deedflow.sources.tables import read_table
from deedflow.warehouse import materialise

OFF_PLAN = "Off-Plan"


def _fact(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "fct_deals")


def _total(c: str = "trans_value") -> Column:
    return F.sum(c).cast(SUM_DECIMAL)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when either is null or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _month(c: str = "instance_date") -> Column:
    return F.trunc(F.to_date(F.col(c)), "month")


def _top_k(grouped: DataFrame, name: str, k: int) -> DataFrame:
    """Top ``k`` groups by total value (nulls last), ties by name; ranks 1..k.

    ``orderBy().limit()`` keeps a top-k per partition before merging, so no
    task sees all groups.
    """
    top = grouped.orderBy(F.col("total_value").desc_nulls_last(), F.col(name).asc()).limit(k)
    window = Window.orderBy(F.col("total_value").desc_nulls_last(), F.col(name).asc())
    return top.select(F.row_number().over(window).alias("rank"), name, "deals", "total_value")


def sales_volume_of(fact: DataFrame) -> DataFrame:
    grains = F.explode(
        F.array(
            F.struct(F.lit("day").alias("grain"), F.to_date("instance_date").alias("period_start")),
            F.struct(F.lit("month").alias("grain"), _month().alias("period_start")),
        )
    )
    return (
        fact.select(grains.alias("g"), "trans_value")
        .groupBy(F.col("g.grain").alias("grain"), F.col("g.period_start").alias("period_start"))
        .agg(F.count(F.lit(1)).alias("deals"), _total().alias("total_value"))
    )


def top_areas_of(fact: DataFrame, k: int = 10) -> DataFrame:
    grouped = (
        fact.where(F.col("area_en").isNotNull())
        .groupBy("area_en")
        .agg(F.count(F.lit(1)).alias("deals"), _total().alias("total_value"))
    )
    return _top_k(grouped, "area_en", k)


def top_projects_of(fact: DataFrame, k: int = 10) -> DataFrame:
    grouped = (
        fact.where(F.col("project_en").isNotNull())
        .groupBy("project_en")
        .agg(F.count(F.lit(1)).alias("deals"), _total().alias("total_value"))
    )
    return _top_k(grouped, "project_en", k)


def property_type_mix_of(fact: DataFrame) -> DataFrame:
    grouped = fact.groupBy("prop_type_en", "prop_sb_type_en").agg(
        F.count(F.lit(1)).alias("deals"), _total().alias("total_value")
    )
    grand = F.sum("total_value").over(Window.partitionBy())
    return grouped.select(
        "prop_type_en", "prop_sb_type_en", "deals", "total_value", ratio(F.col("total_value"), grand).alias("value_share")
    )


def price_per_sqm_of(fact: DataFrame) -> DataFrame:
    qualifying = fact.where(
        F.col("trans_value").isNotNull() & (F.col("actual_area") > 0) & F.col("area_en").isNotNull()
    )
    grouped = qualifying.groupBy("area_en").agg(
        F.count(F.lit(1)).alias("deals"), _total().alias("total_value"), _total("actual_area").alias("total_area")
    )
    return grouped.withColumn("price_per_sqm", ratio(F.col("total_value"), F.col("total_area")))


# ---------------------------------------------------------------- jobs


def sales_volume(spark: SparkSession, source: str) -> DataFrame:
    """Deal count and total value per day and per month of event time."""
    return sales_volume_of(_fact(spark, source))


def top_areas(spark: SparkSession, source: str) -> DataFrame:
    """The ten areas with the highest total value."""
    return top_areas_of(_fact(spark, source))


def top_projects(spark: SparkSession, source: str) -> DataFrame:
    """The ten projects with the highest total value."""
    return top_projects_of(_fact(spark, source))


def property_type_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count, value and value share per property type and subtype."""
    return property_type_mix_of(_fact(spark, source))


def price_per_sqm(spark: SparkSession, source: str) -> DataFrame:
    """Total value over total size per area, over sized deals with a value."""
    return price_per_sqm_of(_fact(spark, source))


def area_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Monthly deals and value per area, with the change against the month before."""
    monthly = (
        _fact(spark, source)
        .where(F.col("area_en").isNotNull())
        .groupBy("area_en", _month().alias("month"))
        .agg(F.count(F.lit(1)).alias("deals"), _total().alias("total_value"))
    )
    window = Window.partitionBy("area_en").orderBy("month")
    previous_month = F.lag("month").over(window)
    prev_value = F.when(previous_month == F.add_months("month", -1), F.lag("total_value").over(window))
    return monthly.withColumn("prev_total_value", prev_value.cast(SUM_DECIMAL)).withColumn(
        "mom_change", ratio(F.col("total_value"), F.col("prev_total_value")) - 1
    )


def rolling_sales_volume(spark: SparkSession, source: str) -> DataFrame:
    """Trailing 30-day deal count and value for every day of the event range."""
    daily = (
        _fact(spark, source)
        .groupBy(F.to_date("instance_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("deals"), F.sum("trans_value").alias("value"))
    )
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    days = calendar.join(daily, on="day", how="left")
    trailing = Window.orderBy(F.unix_date("day")).rangeBetween(-29, 0)
    return days.select(
        "day",
        F.coalesce(F.sum("deals").over(trailing), F.lit(0)).cast("bigint").alias("deals_30d"),
        F.coalesce(F.sum("value").over(trailing), F.lit(0)).cast(SUM_DECIMAL).alias("value_30d"),
    )


def offplan_share(spark: SparkSession, source: str) -> DataFrame:
    """Monthly share of off-plan deals by count and by value."""
    off = F.col("is_offplan_en") == F.lit(OFF_PLAN)
    monthly = _fact(spark, source).groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(F.coalesce(off, F.lit(False))).alias("offplan_deals"),
        F.coalesce(_total(), F.lit(0).cast(SUM_DECIMAL)).alias("total_value"),
        F.coalesce(F.sum(F.when(off, F.col("trans_value"))).cast(SUM_DECIMAL), F.lit(0).cast(SUM_DECIMAL)).alias(
            "offplan_value"
        ),
    )
    return monthly.select(
        "month",
        "deals",
        "offplan_deals",
        ratio(F.col("offplan_deals"), F.col("deals")).alias("offplan_share"),
        "total_value",
        "offplan_value",
        ratio(F.col("offplan_value"), F.col("total_value")).alias("offplan_value_share"),
    )


def group_mix(spark: SparkSession, source: str) -> DataFrame:
    """Monthly deals and value per transaction group, with each group's share."""
    monthly = _fact(spark, source).groupBy(_month().alias("month"), "group_en").agg(
        F.count(F.lit(1)).alias("deals"), _total().alias("total_value")
    )
    month_deals = F.sum("deals").over(Window.partitionBy("month"))
    return monthly.withColumn("deal_share", ratio(F.col("deals"), month_deals))


def rooms_mix(spark: SparkSession, source: str) -> DataFrame:
    """Deals, typical size and price per square metre per room category."""
    sized = F.col("actual_area") > 0
    priced = sized & F.col("trans_value").isNotNull()
    grouped = _fact(spark, source).groupBy("rooms_en").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(F.coalesce(sized, F.lit(False))).alias("sized_deals"),
        F.avg(F.when(sized, F.col("actual_area"))).cast("double").alias("avg_actual_area"),
        F.sum(F.when(priced, F.col("trans_value"))).alias("_value"),
        F.sum(F.when(priced, F.col("actual_area"))).alias("_area"),
    )
    return grouped.select(
        "rooms_en", "deals", "sized_deals", "avg_actual_area", ratio(F.col("_value"), F.col("_area")).alias("price_per_sqm")
    )


def project_activity(spark: SparkSession, source: str) -> DataFrame:
    """Deals, first and last deal, off-plan deals, areas and value per project."""
    off = F.col("is_offplan_en") == F.lit(OFF_PLAN)
    return (
        _fact(spark, source)
        .where(F.col("project_en").isNotNull())
        .groupBy("project_en")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.min("instance_date").alias("first_deal"),
            F.max("instance_date").alias("last_deal"),
            F.count_if(F.coalesce(off, F.lit(False))).alias("offplan_deals"),
            F.count_distinct("area_en").alias("areas"),
            _total().alias("total_value"),
        )
    )


def _priced_and_sized(fact: DataFrame) -> DataFrame:
    return fact.where(
        F.col("trans_value").isNotNull()
        & (F.col("actual_area") > 0)
        & F.col("area_en").isNotNull()
        & F.col("prop_type_en").isNotNull()
    ).withColumn("ppsqm", F.col("trans_value").cast("double") / F.col("actual_area").cast("double"))


def price_outliers(spark: SparkSession, source: str, min_deals: int = 20, fence: float = 3.0) -> DataFrame:
    """Deals whose price per square metre lies beyond ``fence`` IQRs of its group.

    Groups are (area, property type) with at least ``min_deals`` qualifying
    deals; quartiles are exact.
    """
    rows = _priced_and_sized(_fact(spark, source)).where("trans_value > 0")
    quartiles = group_quantiles(rows, ["area_en", "prop_type_en"], "ppsqm", {"q1": 0.25, "q3": 0.75}).where(
        F.col("n") >= min_deals
    )
    # One row per (area, type) group: broadcast it, so a large group never
    # concentrates its deals in one join task.
    quartiles = bounded_broadcast(materialise(quartiles, "outlier-quartiles"), MAX_BROADCAST_KEYS)
    iqr = F.col("q3") - F.col("q1")
    flagged = rows.join(quartiles, on=["area_en", "prop_type_en"]).where(
        (F.col("ppsqm") < F.col("q1") - F.lit(fence) * iqr) | (F.col("ppsqm") > F.col("q3") + F.lit(fence) * iqr)
    )
    return flagged.select(
        "transaction_number", "area_en", "prop_type_en", F.col("ppsqm").alias("price_per_sqm"), "q1", "q3"
    )


def top_projects_per_area(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """The ``k`` projects with the highest total value within each area."""
    grouped = (
        _fact(spark, source)
        .where(F.col("area_en").isNotNull() & F.col("project_en").isNotNull())
        .groupBy("area_en", "project_en")
        .agg(F.count(F.lit(1)).alias("deals"), _total().alias("total_value"))
    )
    window = Window.partitionBy("area_en").orderBy(F.col("total_value").desc_nulls_last(), F.col("project_en").asc())
    ranked = grouped.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select("area_en", "rank", "project_en", "deals", "total_value")


def area_growth(spark: SparkSession, source: str) -> DataFrame:
    """Deal value change per area: latest quarter in the fact against the one before."""
    fact = _fact(spark, source)
    latest = fact.agg(F.max("instance_date")).first()[0]
    if latest is None:
        return spark.createDataFrame(
            [],
            "area_en string, deals_p bigint, deals_q bigint, value_p decimal(38,10), value_q decimal(38,10), growth double",
        )
    quarter = F.trunc(F.to_date("instance_date"), "quarter")
    q_start = F.trunc(F.lit(latest).cast("date"), "quarter")
    p_start = F.add_months(q_start, -3)
    in_q, in_p = quarter == q_start, quarter == p_start
    grouped = (
        fact.where(F.col("area_en").isNotNull() & (in_q | in_p))
        .groupBy("area_en")
        .agg(
            F.count_if(in_p).alias("deals_p"),
            F.count_if(in_q).alias("deals_q"),
            F.sum(F.when(in_p, F.col("trans_value"))).cast(SUM_DECIMAL).alias("value_p"),
            F.sum(F.when(in_q, F.col("trans_value"))).cast(SUM_DECIMAL).alias("value_q"),
        )
        .where((F.col("deals_p") > 0) & (F.col("deals_q") > 0))
    )
    return grouped.withColumn("growth", ratio(F.col("value_q"), F.col("value_p")) - 1)


def price_index_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Monthly price per square metre, indexed to 100 in the first month."""
    qualifying = _fact(spark, source).where(F.col("trans_value").isNotNull() & (F.col("actual_area") > 0))
    monthly = qualifying.groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("deals"), F.sum("trans_value").alias("_v"), F.sum("actual_area").alias("_a")
    ).withColumn("price_per_sqm", ratio(F.col("_v"), F.col("_a")))
    base = F.first("price_per_sqm").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select("month", "deals", "price_per_sqm", (F.lit(100.0) * F.col("price_per_sqm") / base).alias("index"))


def median_price_per_sqm(spark: SparkSession, source: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price per square metre per area and property type.

    ``percentile_approx`` keeps a mergeable sketch per group, computed in one
    pass with map-side partial aggregation; its rank error is 1/accuracy.
    """
    rows = _priced_and_sized(_fact(spark, source))
    return rows.groupBy("area_en", "prop_type_en").agg(
        F.count(F.lit(1)).alias("deals"),
        F.percentile_approx("ppsqm", 0.5, accuracy).alias("approx_median"),
    )


def approx_distinct_projects(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct projects per area (HyperLogLog++), with exact deal counts."""
    return (
        _fact(spark, source)
        .where(F.col("area_en").isNotNull())
        .groupBy("area_en")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.approx_count_distinct("project_en", rsd).alias("approx_projects"),
        )
    )


def metro_price_per_sqm(spark: SparkSession, source: str) -> DataFrame:
    """Price per square metre by nearest metro station and property type.

    Over deals with a value and a positive size whose station and type are
    known; a location view finer than the area.
    """
    qualifying = _fact(spark, source).where(
        F.col("trans_value").isNotNull()
        & (F.col("actual_area") > 0)
        & F.col("nearest_metro_en").isNotNull()
        & F.col("prop_type_en").isNotNull()
    )
    grouped = qualifying.groupBy("nearest_metro_en", "prop_type_en").agg(
        F.count(F.lit(1)).alias("deals"), _total().alias("total_value"), _total("actual_area").alias("total_area")
    )
    return grouped.withColumn("price_per_sqm", ratio(F.col("total_value"), F.col("total_area")))


def procedure_mix(spark: SparkSession, source: str) -> DataFrame:
    """Monthly deals and value per registration procedure, with its value share.

    A null procedure is a group of its own; the share is of the month's total
    value and is null when that total is null or zero.
    """
    monthly = _fact(spark, source).groupBy(_month().alias("month"), "procedure_en").agg(
        F.count(F.lit(1)).alias("deals"), _total().alias("total_value")
    )
    month_value = F.sum("total_value").over(Window.partitionBy("month"))
    return monthly.withColumn("value_share", ratio(F.col("total_value"), month_value))


def freehold_share(spark: SparkSession, source: str) -> DataFrame:
    """Monthly share of freehold deals per area (``is_free_hold_en`` exactly 'Free Hold')."""
    free = F.coalesce(F.col("is_free_hold_en") == F.lit("Free Hold"), F.lit(False))
    monthly = (
        _fact(spark, source)
        .where(F.col("area_en").isNotNull())
        .groupBy(_month().alias("month"), "area_en")
        .agg(F.count(F.lit(1)).alias("deals"), F.count_if(free).alias("freehold_deals"))
    )
    return monthly.withColumn("freehold_share", ratio(F.col("freehold_deals"), F.col("deals")))


def buyer_seller_mix(spark: SparkSession, source: str) -> DataFrame:
    """Monthly deals and value by property type and number of buyers and sellers.

    The transaction group keeps purchases apart from mortgages and gifts; a
    missing attribute is a value of its own.
    """
    attributes = ["group_en", "prop_type_en", "total_buyer", "total_seller"]
    return _fact(spark, source).groupBy(_month().alias("month"), *attributes).agg(
        F.count(F.lit(1)).alias("deals"), _total().alias("total_value")
    )


def project_sell_through(spark: SparkSession, source: str) -> DataFrame:
    """Off-plan sales of each project and month beside its sales of ready units since completion.

    A ready sale counts from the day on which the register says that the
    project was completed; off-plan sales count whatever their date.
    """
    sales = _fact(spark, source).where((F.col("group_en") == "Sales") & F.col("project_en").isNotNull())
    daily = sales.groupBy("project_en", F.to_date("instance_date").alias("day")).agg(
        F.count_if(F.col("is_offplan_en") == OFF_PLAN).alias("offplan"),
        F.count_if(F.col("is_offplan_en") == "Ready").alias("ready"),
    )
    completed = read_table(spark, source, "project_register").select("project_en", "completed_on")
    ready = F.when(F.col("day") >= F.col("completed_on"), F.col("ready")).otherwise(0)
    monthly = (
        daily.join(completed, on="project_en", how="left")
        .groupBy("project_en", _month("day").alias("month"))
        .agg(F.sum("offplan").alias("offplan_deals"), F.sum(ready).alias("ready_deals"))
        .where("offplan_deals + ready_deals > 0")
    )
    so_far = Window.partitionBy("project_en").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("offplan_to_date", F.sum("offplan_deals").over(so_far))


CUBE = ("month", "area_en", "prop_type_en", "group_en")


def market_cube(spark: SparkSession, source: str) -> DataFrame:
    """Totals for every combination of month, area, property type and transaction group, with all subtotals.

    ``grouped_by`` names the attributes that a row is grouped by, which tells a
    subtotal from a missing value.  Deals are first summed per combination and
    project, so the 16 groupings multiply those sums and not the deals.
    """
    priced = F.col("trans_value").isNotNull() & (F.col("actual_area") > 0)
    sums = _fact(spark, source).groupBy(_month().alias("month"), *CUBE[1:], "project_en").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("trans_value").alias("value"),
        F.sum(F.when(priced, F.col("trans_value"))).alias("priced_value"),
        F.sum(F.when(priced, F.col("actual_area"))).alias("priced_area"),
    )
    present = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE]
    # The distinct count is taken from one row per project, so it needs no further copy of the input.
    per_project = sums.cube(*CUBE, "project_en").agg(
        F.grouping("project_en").alias("over_projects"),
        F.concat_ws(",", *present).alias("grouped_by"),
        F.sum("n").alias("n"),
        F.sum("value").alias("value"),
        F.sum("priced_value").alias("priced_value"),
        F.sum("priced_area").alias("priced_area"),
    )
    return (
        per_project.where("over_projects = 0")
        .groupBy("grouped_by", *CUBE)
        .agg(
            F.sum("n").alias("deals"),
            _total("value").alias("total_value"),
            F.count("project_en").alias("projects"),
            ratio(F.sum("priced_value"), F.sum("priced_area")).alias("price_per_sqm"),
        )
    )
