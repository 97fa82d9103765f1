"""Filters of bounded size over 64-bit keys, made on the cluster and sent to every task.

A filter says "no" only for keys that it doesn't hold.  It never grows beyond
``MAX_BITS``; for more keys than it can tell apart it just says "yes" more often,
so whoever uses it decides exactly afterwards.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 64
MIN_BITS = 1 << 16
MAX_BITS = 1 << 27


def key_filter(keys: DataFrame, column: str = "key") -> np.ndarray:
    """The filter of a column of mixed keys: one bit for each, in a power of two of bits."""
    wanted = max(MIN_BITS, keys.count() * BITS_PER_KEY)
    bits = min(MAX_BITS, 1 << (wanted - 1).bit_length())
    at = F.col(column).bitwiseAND(F.lit(bits - 1))
    words = (
        keys.groupBy(F.shiftright(at, 6).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), at.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
        .toArrow()
    )
    found = np.zeros(bits // 64, np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint8)


def may_hold(filter_bytes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter."""
    at = keys.view(np.uint64) & np.uint64(len(filter_bytes) * 8 - 1)
    return (filter_bytes[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


cloudpickle.register_pickle_by_value(sys.modules[__name__])
