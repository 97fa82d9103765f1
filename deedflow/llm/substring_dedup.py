"""Exact removal of long byte strings that occur more than once in a corpus.

Prefix-free parsing, spread over a cluster.  A rolling hash over short grams
picks a trigger inside every window of ``length`` bytes (the smallest gram
hash, leftmost on ties), so equal windows have the same trigger at the same
place, wherever they stand.  Triggers cut the texts into phrases:

1. *Dictionary*: trigger grams are counted over the corpus.  A window whose
   trigger is unique cannot repeat, which settles most of the text without
   ordering any of its suffixes.
2. *Parse*: around each repeated trigger, the window starts are laid out in
   blocks aligned to the trigger.  Windows of one block share an inner string
   and differ only in a few bytes on either side.  Blocks with equal inner
   strings stand next to each other in suffix order; equal blocks are settled
   at once, and only blocks that differ at the sides are compared start by
   start, on the few bytes that differ.

Every step counts by key with partial aggregation, so one passage may occur in
any share of the documents.  Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from deedflow.llm.storage import discard, stored
from deedflow.llm.textbytes import _powers, mix, prefix_hash, slices, span_hash

LENGTH = 400
GRAM = 64
BLOCK = 32

_TRIGGERS = "array<bigint>"
_PARSE = (
    "struct<blocks:array<struct<start:int,low:int,high:int,n:int,inner:bigint,outer:bigint,before:binary,after:binary>>,"
    "own:array<struct<start:int,stop:int>>>"
)
_CUT = "struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>"


def _window_triggers(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, the trigger position of each, the running hash and the gram hashes."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = prefix_hash(data)
    grams = (sums[gram:] - sums[:-gram]) * _powers(len(sums))[1][: len(data) - gram + 1]
    grams *= np.uint64(0xD6E8FEB86659FD93)
    bits = np.uint64(max(24, len(data).bit_length()))  # room for the position beside the hash
    best = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    reach, span = length - gram + 1, 1
    while span * 2 <= reach:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if reach > span:
        best = np.minimum(best[: span - reach], best[reach - span :])
    inside = np.ones(len(best), bool)
    for end in offsets[1:-1]:
        inside[max(0, end - length + 1) : end] = False
    starts = np.flatnonzero(inside)
    triggers = (best[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return starts, triggers, sums, grams


def _lists(values: pa.Array, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One list per row out of values that stand at sorted byte positions."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(positions, offsets).astype(np.int32)), values)


def trigger_grams(length: int = LENGTH, gram: int = GRAM):
    """Column function: the hashes of a text's trigger grams, one for each place."""

    @arrow_udf(_TRIGGERS)
    def grams_of(texts: pa.Array) -> pa.Array:
        parts = []
        for _, data, offsets in slices(texts):
            starts, triggers, _, grams = _window_triggers(data, offsets, length, gram)
            places = triggers[np.flatnonzero(np.diff(triggers, prepend=-1))]
            parts.append(_lists(pa.array(grams[places].astype(np.int64)), places, offsets))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return grams_of


def _parse_slice(
    data: np.ndarray, offsets: np.ndarray, repeated: np.ndarray, length: int, gram: int, block: int
) -> pa.StructArray:
    starts, triggers, sums, grams = _window_triggers(data, offsets, length, gram)
    hit = np.isin(grams[triggers].astype(np.int64), repeated)
    starts, triggers = starts[hit], triggers[hit]
    level = (triggers - starts) // block
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (np.diff(triggers) != 0) | (np.diff(level) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    base = triggers[first] - (level[first] + 1) * block + 1
    low, high = starts[first] - base, starts[last] - base
    rows = np.searchsorted(offsets, starts[first], "right") - 1

    # Inner: what all windows of a block share. Outer: all that they cover together.
    inner = span_hash(sums, base + block - 1, base + length) + (triggers[first] - base).astype(np.uint64)
    outer = mix(span_hash(sums, base + low, base + high + length) + (low * block + high).astype(np.uint64) + inner)
    _, own, place, times = np.unique(
        mix(outer + rows.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True
    )

    # Blocks that repeat within their text are settled here, as runs of window starts.
    twice = np.flatnonzero(times[place] > 1)
    opens = np.ones(len(twice), bool)
    opens[1:] = (starts[first[twice[1:]]] != starts[last[twice[:-1]]] + 1) | (rows[twice[1:]] != rows[twice[:-1]])
    run = np.flatnonzero(opens)
    run_starts = starts[first[twice[run]]]
    run_stops = starts[last[twice[np.append(run[1:], len(twice))[: len(run)] - 1]]] + 1
    in_row = offsets[np.searchsorted(offsets, run_starts, "right") - 1]
    settled = pa.StructArray.from_arrays(
        [pa.array((run_starts - in_row).astype(np.int32)), pa.array((run_stops - in_row).astype(np.int32))],
        ["start", "stop"],
    )

    # One block of each kind goes on to be compared with other texts.
    kept = np.sort(own)
    padded = np.concatenate([np.zeros(block, np.uint8), data, np.zeros(block, np.uint8)])
    ends = pa.array(np.arange(len(kept) + 1, dtype=np.int32) * (block - 1))

    def around(places: np.ndarray) -> pa.Array:
        taken = np.ascontiguousarray(padded[places[:, None] + block + np.arange(block - 1)])
        return pa.Array.from_buffers(pa.binary(), len(kept), [None, ends.buffers()[1], pa.py_buffer(taken)])

    numbers = [base - offsets[rows], low, high, np.minimum(times[place], 2)]
    blocks = pa.StructArray.from_arrays(
        [pa.array(x[kept].astype(np.int32)) for x in numbers]
        + [pa.array(x[kept].astype(np.int64)) for x in (inner, outer)]
        + [around(base[kept]), around(base[kept] + length)],
        ["start", "low", "high", "n", "inner", "outer", "before", "after"],
    )
    return pa.StructArray.from_arrays(
        [_lists(blocks, starts[first[kept]], offsets), _lists(settled, run_starts, offsets)], ["blocks", "own"]
    )


def parse(length: int = LENGTH, gram: int = GRAM, block: int = BLOCK):
    """Column function: how the repeated triggers of a text lay out its window starts.

    ``blocks`` holds one block of each kind, with ``n`` = 2 if it repeats in the
    text; ``own`` the runs of window starts that repeat within the text.
    """

    @arrow_udf(_PARSE)
    def parsed(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        parts = []
        for row, data, offsets in slices(texts):
            grams = repeated.slice(row, len(offsets) - 1).flatten().to_numpy(zero_copy_only=False)
            parts.append(_parse_slice(data, offsets, np.unique(grams), length, gram, block))
        return pa.concat_arrays(parts)

    return parsed


def cut_windows(length: int = LENGTH, block: int = BLOCK):
    """Column function: a text without the bytes that its repeated windows cover."""

    @arrow_udf(_CUT)
    def cut(texts: pa.Array, marks: pa.Array, own: pa.Array) -> pa.Array:
        kept, sizes, removed, spans = [], [], [], []
        bits = np.arange(block)
        for row, data, offsets in slices(texts):
            for k in range(len(offsets) - 1):
                text = data[offsets[k] : offsets[k + 1]]
                depth = np.zeros(len(text) + 1, np.int32)
                if marks[row + k].is_valid:
                    found = marks[row + k].values
                    masks = found.field("mask").to_numpy(zero_copy_only=False)[:, None]
                    starts = found.field("start").to_numpy(zero_copy_only=False)[:, None] + bits
                    starts = starts[(masks >> bits) & 1 == 1]
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, starts + length, -1)
                if own[row + k].is_valid:
                    found = own[row + k].values
                    np.add.at(depth, found.field("start").to_numpy(zero_copy_only=False), 1)
                    np.add.at(depth, found.field("stop").to_numpy(zero_copy_only=False) + (length - 1), -1)
                covered = np.cumsum(depth[:-1]) > 0
                kept.append(text[~covered].tobytes())
                sizes.append(len(text))
                removed.append(int(covered.sum()))
                spans.append(int((covered & ~np.append(False, covered[:-1])).sum()) if len(text) else 0)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["kept", "n_bytes", "n_removed", "n_spans"],
        )

    return cut


def repeated_windows(docs: DataFrame, text: Column, keys: list[Column], length: int = LENGTH) -> DataFrame:
    """Window starts whose string starts elsewhere too, as ``(k1, k2, marks, own)``.

    ``marks`` lists blocks as (start, mask): bit i of the mask stands for the
    window that starts i bytes after ``start``.  ``own`` lists runs of starts.
    """
    sources = docs.select(keys[0].alias("k1"), keys[1].alias("k2"), text.alias("text")).where(F.octet_length("text") >= length)
    grams = stored(
        sources.select("k1", "k2", F.explode(trigger_grams(length)("text")).alias("gram")), "trigger-grams"
    )
    shared = grams.groupBy("gram").count().where("count > 1").select("gram")
    wanted = grams.join(shared, "gram", "left_semi").groupBy("k1", "k2").agg(F.collect_set("gram").alias("grams"))
    parsed = stored(
        sources.join(wanted, ["k1", "k2"]).select("k1", "k2", parse(length)("text", "grams").alias("p")).select("k1", "k2", "p.*"),
        "parse",
    )
    discard(grams)
    blocks = parsed.select("k1", "k2", F.explode("blocks").alias("b")).select("k1", "k2", "b.*")
    kinds = stored(
        blocks.groupBy("inner", "outer").agg(
            F.sum("n").alias("n"), F.min(F.struct("low", "high", "before", "after")).alias("b")
        ),
        "block-kinds",
    )
    # Neighbours in suffix order: kinds that share the inner string.
    neighbours = kinds.groupBy("inner").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    neighbours = neighbours.where("kinds > 1 and least = 1").select("inner")
    windows = (
        kinds.join(neighbours, "inner", "left_semi")
        .select("inner", "outer", "n", "b.*", F.explode(F.sequence("b.low", "b.high")).alias("i"))
        .select(
            "inner", "outer", "n", "i",
            F.xxhash64(
                "inner", "i",
                F.expr(f"substring(before, i + 1, {BLOCK - 1} - i)"),
                F.expr("substring(after, 1, i)"),
            ).alias("window"),
        )
    )
    twice = windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    partly = (
        windows.where("n = 1").join(twice, "window", "left_semi")
        .groupBy("inner", "outer").agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("mask"))
    )
    fully = kinds.where("n > 1").select(
        "inner", "outer", F.expr("shiftleft(1L, b.high + 1) - shiftleft(1L, b.low)").alias("mask")
    )
    marks = (
        blocks.where("n = 1").select("k1", "k2", "start", "inner", "outer")
        .join(partly.unionByName(fully), ["inner", "outer"])
        .groupBy("k1", "k2")
        .agg(F.collect_set(F.struct("start", "mask")).alias("marks"))
    )
    own = parsed.where(F.size("own") > 0).select("k1", "k2", "own").dropDuplicates(["k1", "k2"])
    found = stored(marks.join(own, ["k1", "k2"], "full"), "repeated-windows")
    discard(parsed, kinds)
    return found


def remove_repeated(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", into: str = "cut", length: int = LENGTH
) -> DataFrame:
    """``docs`` with a struct column ``into``: the text's bytes without repeated strings.

    Each byte goes that lies in a string of ``length`` bytes that also starts
    anywhere else in the input, in the same text included.  Strings are judged
    on the input and never reach across texts; the first occurrence goes too.
    The struct has ``kept`` (bytes; a cut may split a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs).

    A null text counts as empty.  Rows that repeat are separate occurrences, so
    they remove each other's text.  An empty input gives an empty result.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    own = F.col(f"`{id_column}`")
    keys = [F.xxhash64(own), F.xxhash64(own, text)]
    marked = repeated_windows(docs, text, keys, length)
    rows = docs.select(F.struct("*").alias("doc"), keys[0].alias("k1"), keys[1].alias("k2"))
    joined = rows.join(marked, ["k1", "k2"], "left")
    return joined.select("doc.*", cut_windows(length)(F.col(f"doc.`{text_column}`"), "marks", "own").alias(into))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, a digest of what is kept, and that text itself."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated(docs).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"),
        decoded("cut.kept").alias("kept_text"),
    )


def without_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings of ``length`` bytes cut from ``text`` and ``n_chars`` brought up to date.

    Bytes of a character that a cut has split are dropped.
    """
    spare = "cut"
    while spare in docs.columns:
        spare += "_"
    cut = remove_repeated(docs, into=spare, length=length)
    whole = F.when(F.col(f"{spare}.n_removed") > 0, decoded(F.col(f"{spare}.kept"))).otherwise(F.col("text"))
    changed = cut.withColumn("text", whole)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*(F.col(f"`{c}`") for c in docs.columns))


@arrow_udf(T.StringType())
def decoded(raw: pa.Array) -> pa.Array:
    """UTF-8 text of byte strings, without incomplete characters."""
    return pa.array([None if b is None else b.decode("utf-8", "ignore") for b in raw.to_pylist()], pa.string())


cloudpickle.register_pickle_by_value(sys.modules[__name__])
