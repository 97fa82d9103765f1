"""Quality rules for documents, led by repetition inside a text.

A suffix array over the words of each text puts suffixes that begin alike next
to each other; the longest common prefix of neighbours then gives, for every
place, the deepest interval of suffixes that share a repeated string with it.
The union of those repeated strings is the repeated part of the text, the
longest of them its longest repeat.  Only strings of ``WINDOW`` words or more
count, so suffixes whose first ``WINDOW`` words are unique are never sorted.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from deedflow.llm.textbytes import _powers, mix, prefix_hash, row_counts, runs, slices, span_hash, white

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LONGEST_REPEAT = 100
SYMBOLS = b"#*$%&|<>"

_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "longest_repeat",
)
_RESULT = "struct<" + ",".join(f"{name}:bigint" for name in _MEASURES) + ",base_failed:boolean,kept:boolean>"
_ROW_SALT = np.uint64(0xA24BAED4963EE407)


def _repeated_keys(keys: np.ndarray) -> np.ndarray:
    """Positions of keys that occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice) == 0:
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return np.flatnonzero(twice[at] == keys)


def longest_repeats(words: np.ndarray, rows: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Places where a string of ``window`` words or more repeats in its row, and its greatest length there.

    ``words`` are word hashes and ``rows`` the row of each word, ascending.
    """
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return none, none
    power, inverse = _powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[: len(words)], out=sums[1:])
    keys = (sums[window:] - sums[:-window]) * inverse[: len(words) - window + 1]
    keys = mix(keys + rows[: len(keys)].astype(np.uint64) * _ROW_SALT)
    inside = np.flatnonzero(rows[: len(keys)] == rows[window - 1 :])
    places = inside[_repeated_keys(keys[inside])]
    if len(places) == 0:
        return none, none

    # Prefix doubling: rank suffixes by their first window, then by twice as many words each time.
    # Suffixes outside ``places`` get ranks of their own, which equal nothing.
    total = len(words)
    own = np.arange(total, 2 * total)
    _, rank = np.unique(keys[places], return_inverse=True)
    levels, reach = [], window
    while True:
        ranks = np.append(own, 0)
        ranks[places] = rank
        levels.append((reach, ranks))
        if rank.max() + 1 == len(rank):
            break
        ahead = ranks[np.minimum(places + reach, total)]
        ahead[places + reach >= total] = 2 * total + places[places + reach >= total]
        order = np.lexsort((ahead, rank))
        new = np.ones(len(order), np.int64)
        new[0] = 0
        new[1:] = (np.diff(rank[order]) != 0) | (np.diff(ahead[order]) != 0)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)
        reach *= 2

    suffixes = places[np.argsort(rank)]
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(left), np.int64)
    for reach, ranks in reversed(levels):
        a, b = left + common, right + common
        within = (a < total) & (b < total)
        equal = within & (ranks[np.minimum(a, total)] == ranks[np.minimum(b, total)])
        common[equal] += reach
    open_ = np.flatnonzero(common > 0)
    for _ in range(window - 1):
        a, b = left[open_] + common[open_], right[open_] + common[open_]
        within = (a < total) & (b < total)
        open_, a, b = open_[within], a[within], b[within]
        same = (words[a] == words[b]) & (rows[a] == rows[left[open_]]) & (rows[b] == rows[left[open_]])
        open_ = open_[same]
        common[open_] += 1
    longest = np.zeros(len(suffixes), np.int64)
    longest[:-1] = common
    longest[1:] = np.maximum(longest[1:], common)
    return suffixes, longest


def _measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    count = len(offsets) - 1
    solid = ~white(data)
    starts, ends = runs(solid, offsets)
    rows = np.searchsorted(offsets, starts, "right") - 1
    sums = prefix_hash(data)
    words = span_hash(sums, starts, ends)

    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(solid & ((data & 0xC0) != 0x80), out=letters[1:])
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    told = letters[line_ends] > letters[line_starts]
    line_rows = np.searchsorted(offsets, line_starts[told], "right") - 1
    lines = mix(span_hash(sums, line_starts[told], line_ends[told]) + line_rows.astype(np.uint64) * _ROW_SALT)
    distinct = np.unique(lines, return_index=True)[1]

    places, longest = longest_repeats(words, rows)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, places, 1)
    np.add.at(depth, places + longest, -1)
    repeated = np.cumsum(depth[:-1]) > 0
    greatest = np.zeros(count, np.int64)
    np.maximum.at(greatest, rows[places], longest)
    return {
        "n_words": row_counts(starts, offsets),
        "word_chars": letters[offsets[1:]] - letters[offsets[:-1]],
        "n_symbols": row_counts(np.flatnonzero(symbol[data]), offsets),
        "n_dup_lines": np.bincount(line_rows, minlength=count) - np.bincount(line_rows[distinct], minlength=count),
        "n_repeat_words": np.bincount(rows[repeated], minlength=count),
        "longest_repeat": greatest,
    }


def quality_of(
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    max_longest_repeat: int = MAX_LONGEST_REPEAT,
):
    """Column function: measures and verdict of a text.

    ``base_failed`` marks texts of under ``min_words`` words or with more than
    ``max_repeated_percent`` of their words in repeated strings; ``kept`` also
    needs a longest repeat of at most ``max_longest_repeat`` words.  A null or
    empty text has no words and fails.
    """

    @arrow_udf(_RESULT)
    def measured(texts: pa.Array) -> pa.Array:
        parts = []
        for _, data, offsets in slices(texts):
            found = _measure(data, offsets)
            failed = (found["n_words"] < min_words) | (
                100 * found["n_repeat_words"] > max_repeated_percent * found["n_words"]
            )
            kept = ~failed & (found["longest_repeat"] <= max_longest_repeat)
            columns = [pa.array(found[name].astype(np.int64)) for name in _MEASURES]
            parts.append(
                pa.StructArray.from_arrays(
                    [*columns, pa.array(failed), pa.array(kept)], [*_MEASURES, "base_failed", "kept"]
                )
            )
        return pa.concat_arrays(parts)

    # Marked so that a filter on the verdict doesn't make Spark measure each text twice.
    return measured.asNondeterministic()


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the measures and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", quality_of()("text").alias("q")).select("doc_id", "q.*")


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` the quality rules keep, with all their columns."""
    judged = docs.select(F.struct("*").alias("doc"), quality_of()("text").alias("quality"))
    return judged.where("quality.kept").select("doc.*")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
