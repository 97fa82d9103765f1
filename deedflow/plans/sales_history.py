"""What earlier sales say: price changes of a unit, and values from comparable sales.

Both jobs order sales within a group (a unit, or an area with its kind of
property) and look back a bounded number of rows.  Windows stream through a
sorted group and spill to disk, so a group may be larger than memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.plans.marts import ratio
from deedflow.schema import SUM_DECIMAL
from deedflow.sources.tables import read_table

SALES = "Sales"
# A value is estimated from at most this many of the latest comparable sales.
COMPARABLES = 10


def resale_gain(spark: SparkSession, source: str) -> DataFrame:
    """Each resale of a unit beside the sale before it, with the change in price.

    Deals that are no sale, have no price or no known unit are left out.
    """
    sales = read_table(spark, source, "fct_deals").where((F.col("group_en") == SALES) & (F.col("trans_value") > 0))
    units = read_table(spark, source, "deal_units").where("unit_id is not null").select("transaction_number", "unit_id")
    order = Window.partitionBy("unit_id").orderBy("instance_date", "transaction_number")
    before = {
        f"previous_{name}": F.lag(column).over(order)
        for name, column in (("transaction", "transaction_number"), ("sold_at", "instance_date"), ("price", "trans_value"))
    }
    sold = sales.join(units, on="transaction_number").select("unit_id", "transaction_number", "instance_date", "trans_value")
    gain = F.col("price") - F.col("previous_price")
    return (
        sold.withColumns(before)
        .where("previous_transaction is not null")
        .withColumnsRenamed({"instance_date": "sold_at", "trans_value": "price"})
        .select("*", gain.cast(SUM_DECIMAL).alias("gain"), ratio(gain, F.col("previous_price")).alias("gain_share"))
    )


def _median(values: Column) -> Column:
    """The median of a sorted array; the mean of the middle two if their number is even."""
    size = F.size(values)
    return (F.get(values, F.floor((size - 1) / 2).cast("int")) + F.get(values, F.floor(size / 2).cast("int"))) / 2


def deal_valuation(spark: SparkSession, source: str) -> DataFrame:
    """An estimate of every deal's value from the latest comparable sales before it.

    Comparable are sales in the same area with the same type and number of rooms.
    """
    place = ["area_en", "prop_sb_type_en", "rooms_en"]
    deals = read_table(spark, source, "fct_deals").where("actual_area > 0 and area_en is not null and prop_sb_type_en is not null")
    deals = deals.select(*place, "instance_date", "transaction_number", "group_en", "trans_value", "actual_area")
    sales = deals.where((F.col("group_en") == SALES) & (F.col("trans_value") > 0))
    price = ratio(F.col("trans_value"), F.col("actual_area"))
    latest = Window.partitionBy(*place).orderBy("instance_date", "transaction_number").rowsBetween(1 - COMPARABLES, 0)
    sales = sales.select(*place, "instance_date", "transaction_number", F.collect_list(price).over(latest).alias("prices"))
    # Deals stand before the sales of the same time, so that only earlier sales count.
    events = deals.select("*", F.lit(0).alias("is_sale"), F.lit(None).cast("array<double>").alias("prices")).unionByName(
        sales.withColumn("is_sale", F.lit(1)), allowMissingColumns=True
    )
    so_far = Window.partitionBy(*place).orderBy("instance_date", "is_sale", "transaction_number")
    valued = events.withColumn("prices", F.last("prices", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    valued = valued.where("is_sale = 0 and prices is not null").withColumn("price_per_sqm", _median(F.array_sort("prices")))
    return valued.select(
        "transaction_number", "trans_value", F.size("prices").cast("bigint").alias("comparables"), "price_per_sqm",
        (F.col("price_per_sqm") * F.col("actual_area").cast("double")).alias("estimated_value"),
    )
