"""Find benchmark text in a corpus: a set join that looks only at the rarest part.

An item is cut into windows of ``WINDOW`` words.  A document that holds a window
also holds every shingle of it, so one shingle per window is enough to find all
candidates, and the rarest one finds the fewest:

1. Shingles of the items are counted over all documents.  A window with a shingle
   that no document has can't occur.
2. Every other window is looked up by its rarest shingle.  Where a document has
   it, the place of the shingle in the window says where the window would start,
   and its length whether it fits there.
3. What remains is compared word by word.

Documents are read twice and never shuffled; only the few places with a wanted
shingle are, together with the words around them.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from deedflow.llm.key_filter import key_filter, may_hold
from deedflow.llm.storage import discard, stored
from deedflow.llm.textbytes import lower_ascii, mix, prefix_hash, runs, slices, span_hash

WINDOW = 10
SHINGLE = 3
# Windows are sent to all executors up to this many rows of about 150 bytes each.
MAX_BROADCAST_WINDOWS = 300_000

_STEP = np.uint64(0x9FB21C651E98DF25)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a slice, and where each text's words begin."""
    low = lower_ascii(data)
    inside = (low >= 128) | ((low - np.uint8(48)) < 10) | ((low - np.uint8(97)) < 26)
    starts, ends = runs(inside, offsets)
    return span_hash(prefix_hash(low), starts, ends), np.searchsorted(starts, offsets)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Keys of the shingles that start at each word; the last ``size - 1`` words start none."""
    count = max(len(words) - size + 1, 0)
    keys = mix(words[:count] + np.uint64(size))
    for k in range(1, size):
        keys = mix(keys * _STEP + words[k : k + count])
    return keys


def item_windows():
    """Column function: the windows of an item, each with the keys of its shingles; a short item is one window."""

    @arrow_udf("array<struct<words:array<bigint>,shingles:array<bigint>>>")
    def windows(texts: pa.Array) -> pa.Array:
        found = []
        for _, data, offsets in slices(texts):
            hashes, first = _words(data, offsets)
            for low, high in zip(first[:-1], first[1:], strict=True):
                own = hashes[low:high].astype(np.int64)
                length = min(WINDOW, len(own))
                size = min(SHINGLE, len(own))
                keys = _shingles(hashes[low:high], size).astype(np.int64)
                starts = range(len(own) - length + 1) if length else ()
                found.append([{"words": own[k : k + length], "shingles": keys[k : k + length - size + 1]} for k in starts])
        return pa.array(found, pa.list_(pa.struct([("words", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))])))

    return windows


def _wanted(hashes: np.ndarray, first: np.ndarray, sizes: list[int], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places and keys of the wanted shingles that lie inside one text."""
    ends = np.repeat(first[1:], np.diff(first))
    places, keys = [], []
    for size in sizes:
        own = _shingles(hashes, size)
        at = np.flatnonzero(may_hold(wanted, own) & (np.arange(len(own)) + size <= ends[: len(own)]))
        places.append(at)
        keys.append(own[at])
    places, keys = np.concatenate(places), np.concatenate(keys)
    order = np.argsort(places, kind="stable")
    return places[order], keys[order]


def shingle_counts(sizes: list[int], wanted):
    """For ``mapInArrow`` over texts: how often each wanted shingle occurs, per batch."""

    def count(batches):
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, data, offsets in slices(batch.column(0)):
                found.append(_wanted(*_words(data, offsets), sizes, wanted.value)[1])
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))], ["shingle", "n"])

    return count


def wanted_places(sizes: list[int], wanted):
    """Column function: a text's word count and the places of wanted shingles.

    ``around`` has the words from ``WINDOW - 1`` before the place to as many after it.
    """

    @arrow_udf("struct<n_words:bigint,found:array<struct<at:int,shingle:bigint,around:array<bigint>>>>")
    def places(texts: pa.Array) -> pa.Array:
        parts = []
        for _, data, offsets in slices(texts):
            hashes, first = _words(data, offsets)
            at, keys = _wanted(hashes, first, sizes, wanted.value)
            padded = np.concatenate([np.zeros(WINDOW - 1, np.uint64), hashes, np.zeros(WINDOW - 1, np.uint64)]).astype(np.int64)
            width = 2 * WINDOW - 1
            around = padded[at[:, None] + np.arange(width)].ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * width), pa.array(around))
            rows = np.searchsorted(first, at, "right") - 1
            inside = pa.StructArray.from_arrays(
                [pa.array((at - first[rows]).astype(np.int32)), pa.array(keys.astype(np.int64)), lists], ["at", "shingle", "around"]
            )
            ends = pa.array(np.searchsorted(at, first).astype(np.int32))
            parts.append(
                pa.StructArray.from_arrays(
                    [pa.array(np.diff(first).astype(np.int64)), pa.ListArray.from_arrays(ends, inside)], ["n_words", "found"]
                )
            )
        return pa.concat_arrays(parts)

    return places


def contamination(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """``(id, n_words, n_hit, items)`` for each row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased.  A word of a document is hit if it lies in any occurrence of a
    window of an item; ``items`` are the ids, as sorted text, of the items with
    a window that occurs.  Rows of ``docs`` that repeat are judged on their own;
    items that repeat count once, and an item without an id hits words but isn't
    listed.  Null texts have no words.  Empty tables give no rows or no hits.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    named = items.select(F.col(f"`{item_id_column}`").cast("string").alias("item"), F.col(f"`{item_text_column}`").alias("text"))
    windows = stored(named.select("item", F.explode(item_windows()("text")).alias("w")).select("item", "w.*"), "item-windows")
    distinct = windows.groupBy("words").agg(F.min("shingles").alias("shingles"))
    parts = stored(distinct.select("words", F.posexplode("shingles").alias("offset", "shingle")), "item-shingles")
    sizes = [r[0] for r in parts.select(F.least(F.lit(SHINGLE), F.size("words"))).distinct().collect()] or [SHINGLE]

    keys = spark.sparkContext.broadcast(key_filter(parts.select("shingle").distinct(), "shingle"))
    counts = texts.select("text").mapInArrow(shingle_counts(sizes, keys), "shingle bigint, n bigint")
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = F.min_by(F.struct("shingle", "offset"), F.struct("n", "offset"))
    lookup = parts.join(counts, "shingle").groupBy("words").agg(F.count("*").alias("known"), rarest.alias("rarest"))
    lookup = lookup.where(F.col("known") == F.size("words") - F.least(F.lit(SHINGLE), F.size("words")) + 1)
    lookup = stored(lookup.select("words", "rarest.*"), "window-lookup")

    keys = spark.sparkContext.broadcast(key_filter(lookup.select("shingle").distinct(), "shingle"))
    read = texts.select(F.monotonically_increasing_id().alias("row"), "id", wanted_places(sizes, keys)("text").alias("p"))
    read = stored(read.select("row", "id", "p.*"), "wanted-places")
    small = lookup.limit(MAX_BROADCAST_WINDOWS + 1).count() <= MAX_BROADCAST_WINDOWS
    start = F.col("at") - F.col("offset")
    matches = (
        read.select("row", "n_words", F.explode("found").alias("f")).select("row", "n_words", "f.*")
        .join(F.broadcast(lookup) if small else lookup, "shingle")
        .where((start >= 0) & (start + F.size("words") <= F.col("n_words")))
        .where(F.slice("around", F.lit(WINDOW) - F.col("offset"), F.size("words")) == F.col("words"))
        .select("row", start.alias("start"), (start + F.size("words")).alias("end"), "words")
    )
    matches = stored(matches, "window-matches")

    # Windows overlap: each adds only the words beyond those before it.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reach")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["reach"]), F.lit(0))).alias("n"),
            F.greatest(done["reach"], span["end"]).alias("reach"),
        ),
        lambda done: done["n"],
    )
    hits = matches.groupBy("row").agg(covered.alias("n_hit"))
    listed = matches.select("row", "words").distinct().join(windows.select("words", "item").distinct(), "words")
    listed = listed.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    result = read.select("row", "id", "n_words").join(hits, "row", "left").join(listed, "row", "left")
    result = stored(
        result.select(
            "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ),
        "contamination",
    )
    discard(windows, parts, lookup, read, matches)
    return result


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those that benchmark windows cover, and how many and which items they come from."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(docs, items).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
