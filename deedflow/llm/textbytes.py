"""Vectorised access to batches of text as UTF-8 bytes.

Text columns reach Python as Arrow arrays.  The helpers here look at a slice of
such an array as one flat byte array with row offsets, so that words, lines and
windows of all its rows are found and hashed by a few numpy passes instead of a
loop over words.  Slices are bounded in bytes (a single longer text makes a
slice of its own), which bounds the memory of a task whatever the batch size.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

SLICE_BYTES = 1 << 19

# Odd multiplier of the polynomial hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def per_process(key: object, build: Callable[[], object]) -> object:
    """``build()``, made once in each Python worker process and then kept.

    The functions of this package travel to the workers by value, so their own
    module variables would start afresh with every task.
    """
    store = sys.modules.setdefault("deedflow_worker_store", types.ModuleType("deedflow_worker_store"))
    values = store.__dict__.setdefault("values", {})
    if key not in values:
        values[key] = build()
    return values[key]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive slices as (first row, bytes, row offsets); null reads as empty text."""
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    texts = texts.fill_null("")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``n`` places."""
    size = 1 << max(20, int(n).bit_length())

    def build() -> tuple[np.ndarray, np.ndarray]:
        def series(factor: int) -> np.ndarray:
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        return series(_BASE), series(_INVERSE)

    return per_process(("powers", size), build)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    values = _powers(len(data) + 1)[0][: len(data)] * (data.astype(np.uint64) + np.uint64(0x1F3D5B79))
    np.cumsum(values, out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, equal for equal strings wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def white(data: np.ndarray) -> np.ndarray:
    """True at the bytes 0x20 and 0x09 to 0x0D, which separate words."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + (((data - np.uint8(65)) < 26) * np.uint8(32))


def runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True that stay inside one row."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[1:-1] = flags[1:] != flags[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    if len(cuts) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kept = flags[cuts[:-1]]
    return cuts[:-1][kept], cuts[1:][kept]


def row_counts(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted byte positions fall into each row."""
    return np.diff(np.searchsorted(positions, offsets)).astype(np.int64)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
