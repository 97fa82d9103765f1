"""Exact per-group quantiles that never load a whole group into one task.

``percentile()`` gathers every value of a group into one buffer, so a group
holding a third of the rows would sit in one task.  Here the rows are sorted
globally by (group, value) with a range-partitioned sort, which splits a
large group over many tasks.  Per (partition, group) block, a small table of
row counts yields each block's offset within its group, so every row gets
its exact rank in the group; only the rows at the ranks a quantile needs are
then aggregated.  Quantiles interpolate linearly at position ``p * (n - 1)``
of the ascending values (0-based), as ``percentile()`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.operators.merge import MAX_BROADCAST_KEYS, bounded_broadcast
from deedflow.warehouse import materialise


def ranked_within_groups(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Adds ``_rank`` (0-based position in the group by ascending value) and ``_n``.

    Group columns must not be null.
    """
    ordered = df.select(*groups, value).orderBy(*groups, value)
    numbered = materialise(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()),
        "ranked-groups",
    )
    blocks = numbered.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))).withColumn(
        "_n", F.sum("_cnt").over(whole)
    )
    # One row per (partition, group) block: broadcast unless there are very many.
    blocks = bounded_broadcast(materialise(blocks, "rank-blocks"), MAX_BROADCAST_KEYS)
    return numbered.join(blocks, on=["_part", *groups]).select(
        *groups,
        value,
        (F.col("_offset") + F.col("_pos") - F.col("_first")).alias("_rank"),
        F.col("_n"),
    )


def group_quantiles(
    df: DataFrame, groups: list[str], value: str, probabilities: dict[str, float]
) -> DataFrame:
    """Exact quantiles of ``value`` per group: one column per named probability.

    Also returns ``n``, the group's row count.
    """
    ranked = ranked_within_groups(df, groups, value)
    needed = F.lit(False)
    picks = []
    for name, p in probabilities.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        needed = needed | (F.col("_rank") == lo) | (F.col("_rank") == hi)
        picks.append((name, p))
    chosen = ranked.where(needed)
    aggs = [F.first("_n").alias("n")]
    for name, p in picks:
        pos = F.lit(p) * (F.col("_n") - 1)
        aggs.append(F.max(F.when(F.col("_rank") == F.floor(pos), F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col("_rank") == F.ceil(pos), F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"_{name}_frac"))
    result = chosen.groupBy(*groups).agg(*aggs)
    return result.select(
        *groups,
        "n",
        *[
            (F.col(f"_{name}_lo") + (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")) * F.col(f"_{name}_frac")).alias(name)
            for name, _ in picks
        ],
    )
