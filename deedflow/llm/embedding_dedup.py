"""Near-duplicate vectors by p-stable hashing, with exact cosine checks.

For vectors of length one, cosine and Euclidean distance say the same, and
projections on Gaussian directions are stable for the latter: cut into steps of
equal width, they agree for near vectors far more often than for distant ones.
``TABLES`` tables each join ``PROJECTIONS`` steps into a bucket key; vectors
that share a bucket are compared exactly.

Equal vectors are compared once.  A bucket is split into parts of bounded size
and each pair of parts is a group of its own, so that no task has to hold a
large bucket.  Groups return counts and one link per vector, not pairs.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from deedflow.llm.graph import components
from deedflow.llm.groups import split_groups, whole_groups
from deedflow.llm.storage import stored
from deedflow.llm.textbytes import per_process

MIN_COSINE = 0.93
TABLES = 14
PROJECTIONS = 8
WIDTH = 2.0
PART = 256
_SEED = 20240517


def _directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    def build() -> tuple[np.ndarray, np.ndarray]:
        draw = np.random.default_rng([_SEED, size])
        count = TABLES * PROJECTIONS
        return draw.standard_normal((size, count)), draw.uniform(0, WIDTH, count)

    return per_process(("directions", size, TABLES, PROJECTIONS, WIDTH), build)


@arrow_udf(T.ArrayType(T.LongType()))
def bucket_keys(vectors: pa.Array) -> pa.Array:
    """A vector's bucket in each table."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    keys = np.zeros((len(sizes), TABLES), np.int64)
    spread = np.random.default_rng(_SEED).integers(1, 1 << 62, PROJECTIONS) | 1
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        own = flat[starts[rows][:, None] + np.arange(size)]
        own /= np.abs(own).max(1, keepdims=True)
        own /= np.linalg.norm(own, axis=1, keepdims=True)
        directions, shifts = _directions(int(size))
        steps = np.floor((own @ directions + shifts) / WIDTH).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
        keys[rows] = (steps * spread).sum(2) + size
    values = pa.array(keys.ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * TABLES), values)


def _compare(min_cosine: float):
    """Compares the rows of each group; groups stand together in the partition."""

    def of_groups(rows: pa.Table) -> pa.RecordBatch:
        group, side, table, ids, copies = (
            rows[name].to_numpy() for name in ("group", "side", "table", "id", "copies")
        )
        keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        lists = rows["vector"].combine_chunks()
        flat = lists.flatten().to_numpy().astype(np.float64)
        sizes = pa.compute.list_value_length(lists).to_numpy()
        width = sizes.max()
        vectors = np.zeros((len(ids), width))
        vectors[np.arange(width) < sizes[:, None]] = flat
        vectors /= np.abs(vectors).max(1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        lefts, rights = [], []
        at = np.arange(len(ids))
        for apart in range(1, len(ids)):
            at = at[at + apart < len(ids)]
            at = at[group[at] == group[at + apart]]
            if not len(at):
                break
            # side 0: all pairs of a part; otherwise only pairs across two parts.
            a = at[(side[at] == 0) | (side[at] != side[at + apart])]
            b = a + apart
            # A pair that an earlier table has put together was counted there.
            earlier = ((keys[a] == keys[b]) & (np.arange(keys.shape[1]) < table[a][:, None])).any(1)
            fresh = ~earlier & (sizes[a] == sizes[b])
            a, b = a[fresh], b[fresh]
            near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine
            lefts.append(a[near])
            rights.append(b[near])
        left = np.concatenate([*lefts, np.zeros(0, np.int64)])
        right = np.concatenate([*rights, np.zeros(0, np.int64)])
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        root = np.arange(len(ids))
        while True:
            lower = np.minimum(root[left], root[right])
            before = root.copy()
            np.minimum.at(root, left, lower)
            np.minimum.at(root, right, lower)
            root = root[root]
            if (root == before).all():
                break
        linked = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[root[linked]])], ["id", "links", "root"]
        )

    return whole_groups(of_groups)


def linked_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """``(id, n_links, component, kept)`` for each row of ``vectors``.

    Vectors with the same label are linked if their cosine is at least
    ``min_cosine``.  A vector that is null, zero or has null or non-finite
    components is linked with nothing, and so is one with a null label.  A row
    with a null id stands alone.  Repeated rows count as vectors of their own.
    """
    rows = vectors.select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").alias("label"), F.col(f"`{vector_column}`").alias("vector")
    )
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(sound & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    same = F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64("vector", "label", F.lit(1)).alias("b"))
    rows = rows.withColumn("same", F.when(sound, same))
    distinct = rows.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    distinct = stored(distinct.withColumn("keys", bucket_keys("vector")), "distinct-vectors")

    placed = distinct.select("id", F.posexplode("keys").alias("table", "key"), "label")
    placed = placed.select("id", "table", F.xxhash64("label", "table", "key").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    # Each part of a bucket meets itself and every other part.
    members = split_groups(placed.join(buckets, "bucket"), F.col("bucket"), "id", "size", PART)
    members = members.select("id", "table", "group", "side")
    grouped = members.join(distinct.select("id", "copies", "vector", "keys"), "id")
    grouped = grouped.repartition("group").sortWithinPartitions("group")
    found = stored(grouped.mapInArrow(_compare(min_cosine), "id bigint, links bigint, root bigint"), "vector-links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = distinct.select("same", "id", "copies").join(counts, "id", "left").join(joined, "id", "left")
    known = known.select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    result = rows.select("id", "same").join(known, "same", "left")
    component = F.coalesce("component", "id")
    return result.select(
        "id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many others it is linked with, its group, and whether it stands for the group."""
    found = linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
