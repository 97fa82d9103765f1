"""Severity of toxic language by cumulative-link ordinal regression.

Grades run from 0 (clean) upwards.  One weight per word moves a document along a
single scale, and thresholds on that scale separate neighbouring grades:
P(grade > k) = sigmoid(score - threshold k).  All thresholds share the weights,
so the rare high grades learn from the common low ones.  The result is the
expected grade.

Words are hashed into ``BUCKETS`` features.  Training pulls weights to zero, so
words that say nothing about the grade leave long texts alone.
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

from deedflow.llm.textbytes import lower_ascii, prefix_hash, runs, slices, span_hash

BUCKETS = 1 << 20
# Bytes of a word's beginning that count as its stem.
STEMS = (5, 7)
# Labelled documents to train on, at most; chosen by a hash of their id.
TRAINING_ROWS = 10_000
# A word must occur in this many training documents to get a weight.
MIN_DOCUMENTS = 8
PENALTY = 1e-3
STEPS = 300


def word_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text: its words and their beginnings, hashed.

    Words are runs of letters, with A-Z lower-cased.  Their beginnings let
    derived and inflected forms share what is known of the stem.
    """
    found = []
    for _, data, offsets in slices(texts):
        lower = lower_ascii(data)
        starts, ends = runs(((lower - np.uint8(97)) < 26) | (lower >= 128), offsets)
        sums = prefix_hash(lower)
        parts = [span_hash(sums, starts, ends)]
        for size in STEMS:
            # A word that is no longer than the stem gives the feature that it has already.
            parts.append(span_hash(sums, starts, np.minimum(ends, starts + size)) + np.uint64(size) * (ends - starts > size))
        words = (np.stack(parts, 1) & np.uint64(BUCKETS - 1)).astype(np.int32)
        edges = np.searchsorted(starts, offsets)
        found += [np.unique(words[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return found


@arrow_udf(T.ArrayType(T.IntegerType()))
def hashed_words(texts: pa.Array) -> pa.Array:
    return pa.array(word_features(texts), pa.list_(pa.int32()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def telling_words(rows: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words that occur mostly in toxic documents."""
    there = np.bincount(words, minlength=BUCKETS)
    bad = np.bincount(words[toxic[rows]], minlength=BUCKETS)
    return (there >= MIN_DOCUMENTS) & (bad >= 0.7 * there)


def graded(rows: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Ordered grades from plain labels: 0, and 1 to 3 for toxic documents by how many telling words they use."""
    counts = np.bincount(rows[telling_words(rows, words, toxic)[words]], minlength=len(toxic))
    return np.where(toxic, 1 + (counts > 1) + (counts > 3), 0)


class SeverityModel:
    """Weights of hashed words and the thresholds between grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, rows: np.ndarray, words: np.ndarray, grades: np.ndarray) -> SeverityModel:
        """Fit by accelerated proximal gradient steps.

        ``rows`` and ``words`` pair each training document with its hashed
        words; ``grades`` holds a grade for each document.
        """
        common = np.flatnonzero(np.bincount(words, minlength=BUCKETS) >= MIN_DOCUMENTS)
        place = np.full(BUCKETS, -1)
        place[common] = np.arange(len(common))
        kept = place[words] >= 0
        rows, columns = rows[kept], place[words[kept]]
        count, top = len(grades), int(grades.max(initial=0))
        above = grades[:, None] > np.arange(max(top, 1))
        share = np.clip(above.mean(0), 1 / (count + 2), 1 - 1 / (count + 2)) if count else np.full(max(top, 1), 0.5)
        thresholds = np.log(1 / share - 1)
        weights = np.zeros(len(common))
        # A bound on how sharply the loss bends, by a few power steps.
        probe = np.ones(len(common))
        bend = 1.0
        for _ in range(8):
            probe = np.bincount(columns, np.bincount(rows, probe[columns], count)[rows], len(common)) / max(count, 1)
            bend = max(float(np.linalg.norm(probe)), 1e-9)
            probe /= bend
        step = 2 / (bend * above.shape[1])
        ahead, momentum = weights, 1.0
        for _ in range(STEPS if len(common) else 0):
            score = np.bincount(rows, ahead[columns], count)
            wrong = _sigmoid(score[:, None] - thresholds) - above
            slope = np.bincount(columns, wrong.sum(1)[rows], len(common)) / count
            moved = ahead - step * slope
            new = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
            faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
            ahead = new + (momentum - 1) / faster * (new - weights)
            weights, momentum = new, faster
            thresholds = np.maximum.accumulate(thresholds + wrong.mean(0))
        full = np.zeros(BUCKETS, np.float32)
        full[common] = weights
        return cls(full, thresholds)

    def expected(self, features: list[np.ndarray]) -> np.ndarray:
        """Expected grade of documents given their hashed words."""
        score = np.array([float(self.weights[words].sum()) for words in features])
        return _sigmoid(score[:, None] - self.thresholds).sum(1) if len(score) else score


def train(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """A model from ``labels(doc_id, toxic)``, on at most ``TRAINING_ROWS`` of them.

    A doc_id that occurs in several rows of ``docs`` is one training document,
    with the smallest of its texts.
    Without labelled documents every document gets the same low severity.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))
    found = sample.select(hashed_words("text").alias("words"), F.col("toxic").cast("int").alias("toxic")).toArrow()
    lists = found["words"].combine_chunks()
    words = lists.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
    toxic = found["toxic"].to_numpy().astype(np.int64) > 0
    return SeverityModel.fit(rows, words, graded(rows, words, toxic))


def severity(model: SeverityModel):
    """Column function: the expected grade of a text; a null or empty text has no words."""
    weights, thresholds = model.weights, model.thresholds

    @arrow_udf("double")
    def expected(texts: pa.Array) -> pa.Array:
        return pa.array(SeverityModel(weights, thresholds).expected(word_features(texts)), pa.float64())

    return expected.asNondeterministic()


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its expected severity, and whether that makes it toxic (0.5 or more)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    judged = docs.select("doc_id", severity(model)("text").alias("severity"))
    return judged.select("doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
