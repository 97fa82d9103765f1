"""Groups of rows that stand together in a partition, handed over whole."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_groups(work: Callable[[pa.Table], pa.RecordBatch]):
    """For ``mapInArrow`` on rows sorted by ``group``: calls ``work`` on one or more whole groups at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column("group").to_numpy()
            # The last group may go on in the next batch.
            other = np.flatnonzero(groups != groups[-1])
            whole = int(other[-1]) + 1 if len(other) else 0
            goes_on = bool(held) and held[-1].column("group")[-1].as_py() == groups[0]
            if whole or (held and not goes_on):
                ready = pa.Table.from_batches([*held, batch.slice(0, whole)])
                held = []
                if ready.num_rows:
                    yield work(ready)
            held.append(batch.slice(whole))
        if held:
            yield work(pa.Table.from_batches(held))

    return run


def split_groups(members: DataFrame, group: Column, item: str, size: str, part_rows: int) -> DataFrame:
    """Deal large groups out as pairs of parts of about ``part_rows`` rows.

    Every two rows of a group meet in exactly one of the new ``group``s: in that
    of their part (``side`` is 0 there), or in that of their two parts, where
    ``side`` tells the parts apart.
    """
    parts = F.ceil(F.col(size) / part_rows).cast("int")
    dealt = members.withColumn("_parts", parts).withColumn("_part", F.pmod(F.xxhash64(item), F.col("_parts")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    low, high = F.least("_part", "_other"), F.greatest("_part", "_other")
    side = F.when(low == high, 0).otherwise(F.col("_part") + 1)
    return dealt.withColumn("side", side).withColumn("group", F.xxhash64(group, low, high)).drop("_parts", "_part", "_other")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
