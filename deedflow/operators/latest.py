"""Keep the last arrival of each key.

``row_number() == 1`` over a window partitioned by the key plans as a
``WindowGroupLimit``: every map task first keeps only its own last row per
key, so a key that holds a large share of the rows is reduced before the
shuffle instead of being sent whole to one task.

For that, map tasks sort all their rows, which spills to disk when the rows are
wide and many.  ``last_wide_row_per_key`` does without.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for every value of ``key``."""
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


# Wide rows of one key that a task can take.
MANY_ROWS = 10_000


def last_wide_row_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """As :func:`last_per_key`, for wide rows whose keys mostly differ: they are only sorted after the shuffle.

    Keys with more than ``MANY_ROWS`` rows are few.  Their last rows are found
    first, on the columns of ``order`` alone, and their other rows are not shuffled.
    """
    place = F.struct(*order)
    many = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > MANY_ROWS).select(key)
    crowded = df.select(key, place.alias("_last")).join(F.broadcast(many), on=key, how="left_semi")
    rows = df.join(F.broadcast(last_per_key(crowded, key, ["_last"])), on=key, how="left")
    rows = rows.where(F.col("_last").isNull() | (F.col("_last") == place)).drop("_last")
    window = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    # The first row of its key has none before it.  Asking for its rank would bring back the sort before the shuffle.
    return rows.withColumn("_before", F.lag(F.lit(1)).over(window)).where(F.col("_before").isNull()).drop("_before")
