"""Near-duplicate documents by word shingles, found with HyperMinHash sketches.

A document is its set of distinct shingles.  Its sketch splits the shingle
hashes over ``REGISTERS`` buckets and keeps the smallest hash of each in 16
bits: the count of leading zeros and the ten bits after them.  Documents that
agree in all registers of a band are candidates; the sketches, corrected for
registers that agree by chance, rule out distant ones; the full shingle sets
decide.

Groups of near copies can be any share of the corpus, so that most pairs are
never compared.  First, the members of each band are compared with its central
member, the one that shares most bands with others: mostly the original of the
copies.  What is linked joins one group, and a band that is left with one group
is done.  In the other bands all pairs across groups are compared, in parts of
bounded size, each pair in the first band that it shares; linked groups join at
once, which spares further comparisons.  So no link between groups is missed.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from deedflow.llm.graph import components
from deedflow.llm.groups import split_groups, whole_groups
from deedflow.llm.storage import stored
from deedflow.llm.textbytes import lower_ascii, mix, prefix_hash, runs, slices, span_hash, white

SHINGLE_WORDS = 5
MIN_PERCENT = 80
REGISTERS = 128
BAND = 4
# Members of a large band are compared in parts of about this many documents and shingles.
PART = 1000
PART_SHINGLES = 2_000_000
_MANTISSA = 10
_EMPTY = 0xFFFF

_SKETCH = "struct<n:bigint,key1:bigint,key2:bigint,registers:binary,bands:array<bigint>>"


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text of fewer than ``words`` words has its whole sequence as one shingle;
    a null text or one without words has none.
    """
    sets = []
    for _, data, offsets in slices(texts):
        starts, ends = runs(~white(data), offsets)
        hashes = span_hash(prefix_hash(lower_ascii(data)), starts, ends)
        first = np.searchsorted(starts, offsets)
        joined = hashes.copy()
        for k in range(1, words):
            joined[: len(joined) - k] = mix(joined[: len(joined) - k] * np.uint64(0x9FB21C651E98DF25) + hashes[k:])
        for low, high in zip(first[:-1], first[1:], strict=True):
            if high - low >= words:
                sets.append(np.unique(joined[low : high - words + 1]))
            elif high > low:
                whole = np.array([high - low], np.uint64)
                for k in range(low, high):
                    whole = mix(whole * np.uint64(0x9FB21C651E98DF25) + hashes[k : k + 1])
                sets.append(whole)
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set of 64-bit hashes."""
    shift = np.uint64(64 - REGISTERS.bit_length() + 1)
    first = np.searchsorted(shingles, np.arange(REGISTERS, dtype=np.uint64) << shift)
    filled = np.diff(np.append(first, len(shingles))) > 0
    rest = (shingles[first[filled]] & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.float64) + 1.0
    # The exponent of a float counts leading zeros; its top bits are the digits that follow them.
    found = np.full(REGISTERS, _EMPTY, np.uint16)
    found[filled] = (rest.view(np.uint64) >> np.uint64(52 - _MANTISSA)) & np.uint64(0x7FFF)
    return found


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Keys of the bands of one or more sketches; 0 for a band without any shingle."""
    packed = registers.view(np.uint64)
    place = np.arange(REGISTERS // BAND, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
    return np.where(packed == np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0), mix(packed + place) | np.uint64(1))


def sketches(words: int):
    """Column function: set size, set digest, registers and band keys of a text."""

    @arrow_udf(_SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, keys1, keys2, registers, bands = [], [], [], [], []
        for shingles in shingle_sets(texts, words):
            sizes.append(len(shingles))
            keys1.append(int(shingles.sum(dtype=np.uint64).astype(np.int64)))
            keys2.append(int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64)))
            found = registers_of(shingles)
            registers.append(found.tobytes())
            keys = band_keys(found)
            bands.append(keys[keys != 0].astype(np.int64))
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, pa.int64()),
                pa.array(keys1, pa.int64()),
                pa.array(keys2, pa.int64()),
                pa.array(registers, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["n", "key1", "key2", "registers", "bands"],
        )

    return sketch


def possible(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, min_percent: int) -> np.ndarray:
    """Whether registers and sizes of two sets leave the wanted similarity possible.

    The share of equal registers is corrected for registers of different minima
    that agree by chance, and may fall short by six standard errors.
    """
    used = np.maximum(((a != _EMPTY) | (b != _EMPTY)).sum(1), 1)
    equal = ((a == b) & (a != _EMPTY)).sum(1)
    ratio = np.maximum(n_a, n_b) / np.maximum(np.minimum(n_a, n_b), 1)
    chance = 0.169919487 * 4 * ratio / (1 + ratio) ** 2 / (1 << _MANTISSA)
    estimate = (equal / used - chance) / (1 - chance)
    wanted = min_percent / 100
    return (estimate >= wanted - 6 * np.sqrt(wanted * (1 - wanted) / used)) & (100 >= min_percent * ratio)


def plausible(min_percent: int):
    """Column function: whether two sketches leave the wanted similarity possible."""

    @arrow_udf("boolean")
    def check(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in (left, right))
        sizes = (x.to_numpy(zero_copy_only=False) for x in (n_left, n_right))
        return pa.array(possible(a, b, *sizes, min_percent))

    return check


def alike(words: int, min_percent: int):
    """Column function: whether the full shingle sets of two texts are similar enough."""

    @arrow_udf("boolean")
    def check(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for k in range(0, len(left), 64):
            pairs = zip(shingle_sets(left[k : k + 64], words), shingle_sets(right[k : k + 64], words), strict=True)
            for a, b in pairs:
                both = len(a) + len(b) - len(np.union1d(a, b))
                found.append(both > 0 and 100 * both >= min_percent * (len(a) + len(b) - both))
        return pa.array(found, pa.bool_())

    return check


def _linked(pairs: DataFrame, sketched: DataFrame, texts: DataFrame, words: int, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    for side in ("a", "b"):
        own = sketched.select(F.col("id").alias(side), F.col("registers").alias(f"r_{side}"), F.col("n").alias(f"n_{side}"))
        pairs = pairs.join(own, side)
    near = pairs.where(plausible(min_percent)("r_a", "r_b", "n_a", "n_b")).select("a", "b")
    for side in ("a", "b"):
        near = near.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"t_{side}")), side)
    return near.where(alike(words, min_percent)("t_a", "t_b")).select("a", "b")


def _across_groups(words: int, min_percent: int):
    """Links between members of a band that belong to different groups so far."""

    def of_band(rows: pa.Table) -> tuple[list[int], list[int]]:
        _, group = np.unique(rows["component"].to_numpy(zero_copy_only=False), return_inverse=True)
        side, band, sizes = (rows[c].to_numpy() for c in ("side", "band", "n"))
        registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        keys = band_keys(registers)
        here = np.flatnonzero((keys == band[:1].astype(np.uint64)).all(0))[0]
        sets = shingle_sets(rows["text"].combine_chunks(), words)
        lefts, rights = [], []
        for a in range(len(group) - 1):
            b = a + 1 + np.flatnonzero((group[a + 1 :] != group[a]) & ((side[a] == 0) | (side[a + 1 :] != side[a])))
            b = b[~((keys[b, :here] == keys[a, :here]) & (keys[a, :here] != 0)).any(1)]
            b = b[possible(registers[b], registers[a], sizes[b], sizes[a], min_percent)]
            while len(b):
                # One member of each other group first: a link makes the rest of that group superfluous.
                first = b[np.unique(group[b], return_index=True)[1]]
                lengths = np.array([len(sets[k]) for k in first])
                flat = np.concatenate([sets[k] for k in first])
                at = np.minimum(np.searchsorted(sets[a], flat), len(sets[a]) - 1)
                both = np.add.reduceat(sets[a][at] == flat, np.cumsum(lengths) - lengths, dtype=np.int64)
                near = first[100 * both >= min_percent * (len(sets[a]) + lengths - both)]
                for k in near:
                    lefts.append(a)
                    rights.append(int(k))
                    group[group == group[k]] = group[a]
                b = np.setdiff1d(b, first, assume_unique=True)
                b = b[group[b] != group[a]]
        return lefts, rights

    def work(rows: pa.Table) -> pa.RecordBatch:
        groups = rows["group"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        lefts, rights = [], []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            a, b = of_band(rows.slice(start, end - start))
            lefts += [start + k for k in a]
            rights += [start + k for k in b]
        ids = rows["id"].combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(x, pa.int64())) for x in (lefts, rights)], ["a", "b"])

    return whole_groups(work)


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """``(id, n_shingles, component, kept)`` for every row of ``docs``.

    Documents are linked when their shingle sets share at least ``min_percent``
    percent of their union; ``component`` is the smallest id that links reach.
    A document without words is linked with nothing.  Rows with the same id
    count as one document; a row with a null id stands alone and is kept, with
    a null component.  An empty input gives an empty result.
    """
    sources = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    rows = stored(sources.select("id", sketches(words)("text").alias("s")).select("id", "s.*"), "sketches")
    known = rows.where("id is not null and n > 0")
    sets = stored(
        known.groupBy("key1", "key2").agg(F.min("id").alias("id"), F.min_by(F.struct("n", "registers", "bands"), "id").alias("s"))
        .select("key1", "key2", "id", "s.*"),
        "distinct-sets",
    )
    banded = sets.select("id", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = banded.join(shared, "band")
    weights = members.groupBy("id").agg(F.sum("size").alias("weight"))
    members = stored(members.select("band", "id", "n").join(weights, "id"), "band-members")
    texts = stored(sources.join(weights.select("id"), "id", "left_semi"), "candidate-texts")
    sketched = sets.select("id", "n", "registers")

    same_set = known.select("id", "key1", "key2").join(sets.select("key1", "key2", F.col("id").alias("b")), ["key1", "key2"])
    same_set = same_set.select(F.col("id").alias("a"), "b").where("a != b")

    rank = F.struct("weight", "id")
    centres = members.groupBy("band").agg(F.max_by("id", rank).alias("centre"))
    pairs = members.join(centres, "band").where("id != centre")
    pairs = pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    links = stored(_linked(pairs, sketched, texts, words, min_percent), "central-links")

    joined = components(links)
    rest = members.join(centres.select("band", F.col("centre").alias("id")), ["band", "id"], "left_anti")
    group = F.coalesce("component", "id").alias("component")
    rest = rest.select("band", "id", "n").join(joined, "id", "left").select("band", "id", "n", group)
    open_bands = rest.groupBy("band").agg(
        F.greatest(F.count("*"), F.sum("n") * PART / PART_SHINGLES).alias("size"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    rest = rest.drop("n").join(open_bands.where("low != high").select("band", "size"), "band")
    rest = split_groups(rest, F.col("band"), "id", "size", PART).drop("size")
    rest = rest.join(sketched, "id").join(texts, "id").repartition("group").sortWithinPartitions("group")
    kind = docs.schema[id_column].dataType.simpleString()
    found = rest.mapInArrow(_across_groups(words, min_percent), f"a {kind}, b {kind}")
    joined = components(same_set.unionByName(joined.select(F.col("id").alias("a"), F.col("component").alias("b"))).unionByName(found))
    labels = rows.select("id", F.col("n").alias("n_shingles")).join(joined, "id", "left")
    component = F.coalesce("component", "id")
    return labels.select("id", "n_shingles", component.alias("component"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its set size, its group and whether it stands for the group, on shingles of four words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = near_duplicates(docs, words=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest ``doc_id``, nulls last.

    Every row is a document of its own here, also if its ``doc_id`` is null or
    occurs in other rows.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    groups = near_duplicates(numbered.select("row", "doc.text"), "row").select(F.col("id").alias("row"), "component")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = numbered.select("row", "doc.doc_id").join(groups, "row").groupBy("component").agg(F.min_by("row", rank).alias("row"))
    return numbered.join(first, "row", "left_semi").select("doc.*")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
