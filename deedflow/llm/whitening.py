"""Whiten vectors: centred, uncorrelated components of equal variance.

The vectors are laid out as the blocks of a distributed matrix.  Its transpose
times itself gives the scatter, a small matrix that is decomposed on the driver;
a second multiplication projects every row on the leading components.

Vectors are first rounded to a grid, so that sums and deviations are exact and
equal vectors are found as such: the covariance counts each distinct vector once.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.storage import discard, stored

COMPONENTS = 16
# Grid steps per unit, and the grid's offset from zero.
STEPS = 64
OFFSET = 1_000_000
# Vectors with an entry at or beyond this are dropped like infinite ones.
MAX_ENTRY = float(1 << 24)
BLOCK_ROWS = 512
# The shared dimension of the scatter is split, so that a task holds about this many blocks.
BLOCKS_PER_TASK = 64

_RESULT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _rows_of(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(width: int):
    """For ``mapInArrow`` over grid vectors: their number and sum, per batch."""

    def add(batches):
        for batch in batches:
            total = _rows_of(batch.column("x"), width).sum(0)
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "sums": pa.array([total], pa.list_(pa.int64()))})

    return add


def _blocks(width: int, n: int, sums: list[int]):
    """For ``mapInArrow`` over (id, x, distinct): blocks of centred rows, with the exact deviation of each row."""

    def build(batches):
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            apart = _rows_of(batch.column("x"), width) * n - np.array(sums, np.int64)
            fits = (apart.astype(np.float64) ** 2).sum(1) < 9.2e18
            deviations = pa.array((apart * apart).sum(1), mask=~fits)
            distinct = batch.column("is_distinct").to_numpy(zero_copy_only=False)
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                rows = slice(first, first + BLOCK_ROWS)
                centred = np.zeros((BLOCK_ROWS, width))
                centred[: len(apart[rows])] = apart[rows] / n
                ids = batch.column("id").slice(first, BLOCK_ROWS)
                one = pa.array([0, len(ids)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.ListArray.from_arrays(one, ids),
                        pa.ListArray.from_arrays(one, deviations.slice(first, BLOCK_ROWS)),
                        pa.array([distinct[rows].astype(np.uint8).tobytes()]), pa.array([centred.tobytes("F")]),
                    ],
                    ["part", "number", "ids", "deviations", "is_distinct", "centred"],
                )
                number += 1

    return build


def _scatter(blocks: DataFrame, width: int, height: int) -> np.ndarray:
    """The distinct rows' matrix, transposed, times itself."""

    def only_distinct(block):
        rows = np.frombuffer(block["centred"], np.float64).reshape(width, BLOCK_ROWS).copy()
        kept = np.frombuffer(block["is_distinct"], np.uint8)
        rows[:, : len(kept)] *= kept
        return (block["block"], 0), DenseMatrix(BLOCK_ROWS, width, rows.ravel())

    rows = BlockMatrix(blocks.select("block", "is_distinct", "centred").rdd.map(only_distinct), BLOCK_ROWS, width, height * BLOCK_ROWS, width)
    # All products add up to one block. The JVM class can split the shared dimension over tasks; the Python one has no argument for it.
    splits = -(-height // BLOCKS_PER_TASK)
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def _projected(blocks: DataFrame, whitening: np.ndarray, height: int) -> DataFrame:
    """``(block, whitened)``: each block times the whitening matrix, column by column.

    The product of a tall matrix would lie on few tasks.  So the blocks are laid
    out as a square, and the whitening matrix stands once for each column of it.
    """
    spark = blocks.sparkSession
    width, count = whitening.shape
    side = math.ceil(math.sqrt(height))

    def placed(block):
        return divmod(block["block"], side), DenseMatrix(BLOCK_ROWS, width, np.frombuffer(block["centred"], np.float64))

    rows = BlockMatrix(blocks.select("block", "centred").rdd.map(placed), BLOCK_ROWS, width, side * BLOCK_ROWS, side * width)
    copies = spark.sparkContext.parallelize(range(side)).map(lambda k: ((k, k), DenseMatrix(width, count, whitening.ravel("F"))))
    product = rows.multiply(BlockMatrix(copies, width, count, side * width, side * count))
    values = product.blocks.map(lambda b: (b[0][0] * side + b[0][1], bytearray(b[1].toArray().astype(np.float64).tobytes("F"))))
    return spark.createDataFrame(values, "block int, whitened binary")


def _covariance(count: int):
    """For ``mapInArrow`` over projected blocks: the scatter of their distinct rows."""

    def add(batches):
        for batch in batches:
            total = np.zeros((count, count))
            for raw, distinct in zip(batch.column("whitened").to_pylist(), batch.column("is_distinct").to_pylist(), strict=True):
                kept = np.frombuffer(distinct, np.uint8) == 1
                own = np.frombuffer(raw, np.float64).reshape(count, BLOCK_ROWS)[:, : len(kept)][:, kept]
                total += own @ own.T
            yield pa.RecordBatch.from_pydict({"scatter": pa.array([total.ravel()], pa.list_(pa.float64()))})

    return add


def _unfolded(count: int, n: int, explained: np.ndarray, has_variance: np.ndarray, error: float):
    """For ``mapInArrow`` over projected blocks: one row for each vector and component."""

    def unfold(batches):
        for batch in batches:
            for ids, deviations, raw in zip(batch.column("ids"), batch.column("deviations"), batch.column("whitened").to_pylist(), strict=True):
                size = len(ids)
                values = np.frombuffer(raw, np.float64).reshape(count, BLOCK_ROWS)[:, :size].T.ravel()
                each = pa.array(np.repeat(np.arange(size), count))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values.take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)), pa.array(np.full(size * count, n)),
                        deviations.values.take(each), pa.array(values, mask=np.tile(~has_variance, size)),
                        pa.array(np.tile(explained, size)), pa.array(np.full(size * count, error)),
                    ],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return unfold


def whitened(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` for each usable row and leading component.

    An entry c becomes x = floor(64 c) + 1,000,000.  ``n`` counts the distinct
    vectors x, S is their sum, and their covariance V has divisor n.  Components
    are V's unit eigenvectors, numbered from 1 by falling eigenvalue e.
    ``deviation`` sums (n x - S)^2 exactly, null if that needs more than 64 bits;
    ``whitened`` is x - S / n on the component, over the root of e;
    ``explained`` is e's share of all variance; ``identity_error`` says how far
    the covariance of the whitened distinct vectors is from the identity.

    Dropped are null and empty vectors, those with null, non-finite or huge
    entries (``MAX_ENTRY``), and those of another length than most.  Repeated
    rows and null ids are kept as rows of their own.  A component without
    variance has null ``whitened`` values.  Without usable rows the result is empty.
    The driver holds a square matrix of the vectors' length.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_column].dataType
    source = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda c: F.coalesce(F.abs(c) < MAX_ENTRY, F.lit(False)) & ~F.isnan(c))
    grid = F.transform("vector", lambda c: F.floor(c * STEPS) + F.lit(OFFSET).cast("bigint"))
    rows = source.where(sound & (F.size("vector") > 0)).select(F.monotonically_increasing_id().alias("row"), "id", grid.alias("x"))
    rows = stored(rows, "grid-vectors")
    length = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if length is None:
        return rows.select("id", *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in _RESULT.split(", ")))
    width = length["width"]
    same = rows.where(F.size("x") == width)
    first = same.groupBy("x").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("is_distinct"))
    marked = same.join(first, "row", "left").select("id", "x", F.coalesce("is_distinct", F.lit(False)).alias("is_distinct"))
    marked = stored(marked, "distinct-vectors")
    discard(rows)

    partial = marked.where("is_distinct").select("x").mapInArrow(_sums(width), "n bigint, sums array<bigint>")
    entries = partial.select("n", F.posexplode("sums").alias("at", "sum")).groupBy("at")
    totals = entries.agg(F.sum("n").alias("n"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).orderBy("at").collect()
    n, sums = totals[0]["n"], [int(r["sum"]) for r in totals]

    layout = f"part int, number int, ids array<{kind.simpleString()}>, deviations array<bigint>, is_distinct binary, centred binary"
    blocks = stored(marked.mapInArrow(_blocks(width, n, sums), layout), "centred-blocks")
    parts, deepest = blocks.agg(F.max("part") + 1, F.max("number") + 1).first()
    blocks_at = blocks.withColumn("block", F.col("number") * parts + F.col("part"))
    height = parts * deepest

    covariance = _scatter(blocks_at, width, height) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    count = min(components, width)
    values, directions = np.maximum(values[::-1], 0.0), directions[:, ::-1]
    has_variance = values[:count] > values[0] * width * np.finfo(float).eps
    scale = np.where(has_variance, 1 / np.sqrt(np.where(has_variance, values[:count], 1.0)), 0.0)
    explained = values[:count] / (values.sum() or 1.0)

    projected = blocks_at.select("block", "ids", "deviations", "is_distinct").join(_projected(blocks_at, directions[:, :count] * scale, height), "block")
    projected = stored(projected, "projected-blocks")
    scatter = projected.select("is_distinct", "whitened").mapInArrow(_covariance(count), "scatter array<double>")
    scatter = scatter.select(F.posexplode("scatter").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("v")).orderBy("at").collect()
    apart = np.array([r["v"] for r in scatter]).reshape(count, count) / n - np.eye(count)
    error = float(np.abs(apart[np.ix_(has_variance, has_variance)]).max(initial=0.0))
    discard(marked, blocks)

    unfold = _unfolded(count, n, explained, has_variance, error)
    return projected.select("ids", "deviations", "whitened").mapInArrow(unfold, f"id {kind.simpleString()}, {_RESULT}")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumnRenamed("id", "vec_id")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
