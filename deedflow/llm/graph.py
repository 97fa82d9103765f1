"""Connected components of link tables too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.storage import discard, stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it can reach.

    Alternates two steps until every id points to the smallest of its component:
    each id hands its larger neighbours, then its smaller ones, to the smallest
    id it knows.  That takes a logarithmic number of steps, and links never
    outnumber those given.  Each step is written to shared storage, so a lost
    executor costs no more than one step.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours go to the smallest id around a.
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then a and its smaller neighbours go to the smallest of those.
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        moved = stored(moved.unionByName(smallest.withColumnRenamed("m", "b")).distinct(), "links")
        discard(links)
        links = moved
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _all_stars(links: DataFrame) -> bool:
    """Whether each id on the left has one link, to an id that stands only on the right."""
    ends = links.select(F.explode(F.array(F.struct("a", F.lit(1).alias("left")), F.struct(F.col("b").alias("a"), F.lit(0).alias("left")))).alias("e"))
    seen = ends.groupBy("e.a").agg(F.sum("e.left").alias("left"), F.min("e.left").alias("least"))
    return seen.where("left > 1 or (left = 1 and least = 0)").isEmpty()
