"""Packing of tokenised documents into training sequences of fixed length.

Linear grouping for bin packing.  Long pieces, in order of length, are divided
into groups of equal size and rounded up to the longest of their group, which
leaves few sizes.  Configurations of those sizes are chosen to fill a sequence
as well as they can, each used as often as its pieces last; then actual pieces
take the places, and short pieces go where they fit best.

All of this needs only how many pieces there are of each length, a table no
longer than a sequence.  The plan says where the k-th piece of each length goes;
the pieces themselves stay on the cluster, numbered within their length.
"""

from __future__ import annotations

import bisect
import os
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from deedflow.llm.bpe import encoder
from deedflow.llm.storage import stored

CAPACITY = 2048
GROUPS = 48
# Pieces of up to this share of a sequence fill the gaps that the longer ones leave.
SHORT = 8
# Pieces of one length are numbered in blocks of about this many rows.
ROWS_PER_BLOCK = 250_000

_PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def token_pieces(spec: str, capacity: int = CAPACITY, end_id: int = 0):
    """Column function: the pieces of a text's ids, closed by ``end_id``, of at most ``capacity`` tokens."""

    @arrow_udf(_PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        numbers, starts, lengths, sums, counts = [], [], [], [], [0]
        for ids, ends in encoder(spec).encode(texts):
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                own = np.append(ids[a:b], end_id).astype("<u4")
                for k, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    numbers.append(k)
                    starts.append(start)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part.tobytes()))
                counts.append(len(numbers))
        values = pa.StructArray.from_arrays(
            [pa.array(numbers, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
            ["piece", "start", "length", "ids_crc32"],
        )
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), values)

    return pieces.asNondeterministic()


def _fullest(sizes: list[int], left: list[int], room: int) -> list[int]:
    """How many of each size to take so that their sum comes closest to ``room`` without passing it."""
    reached = np.full(room + 1, -1)
    reached[0] = len(sizes)
    used = []
    for k, (size, count) in enumerate(zip(sizes, left, strict=True)):
        taken = np.zeros(room + 1, np.int64)
        for n in range(1, min(count, room // size) + 1 if size else 0):
            source = np.flatnonzero(reached[: room + 1 - size] >= 0)
            source = source[taken[source] == n - 1]
            fresh = source[reached[source + size] < 0] + size
            if not len(fresh):
                break
            reached[fresh], taken[fresh] = k, n
        used.append(taken)
    total = int(np.flatnonzero(reached >= 0)[-1])
    chosen = [0] * len(sizes)
    while total:
        k = int(reached[total])
        chosen[k] = int(used[k][total])
        total -= chosen[k] * sizes[k]
    return chosen


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> np.ndarray:
    """Where pieces go, from the number of pieces of each length.

    Rows are (length, first, count, sequence, offset): the pieces of that length
    numbered from ``first`` on go, one each, into the sequences from ``sequence``
    on, all at ``offset``.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = {}  # by free room: first sequence, how many
    rooms: list[int] = []
    sequences = 0

    def release(room: int, first: int, count: int) -> None:
        if room not in free:
            bisect.insort(rooms, room)
        free.setdefault(room, []).append((first, count))

    # Groups of equal size, longest first, each a list of [length, next number, left].
    long = sorted((x for x in counts if x > capacity // SHORT), reverse=True)
    share = -(-sum(counts[x] for x in long) // groups) or 1
    grouped: list[list[list[int]]] = []
    space = 0
    for length in long:
        number, left = 0, counts[length]
        while left:
            if not space:
                grouped.append([])
                space = share
            part = min(left, space)
            grouped[-1].append([length, number, part])
            number, left, space = number + part, left - part, space - part
    sizes = [group[0][0] for group in grouped]
    left = [sum(part[2] for part in group) for group in grouped]

    for k in range(len(sizes)):
        while left[k]:
            left[k] -= 1
            chosen = _fullest(sizes[k:], left[k:], capacity - sizes[k])
            left[k] += 1
            chosen[0] += 1
            times = min(left[k + i] // n for i, n in enumerate(chosen) if n)
            places = [k + i for i, n in enumerate(chosen) for _ in range(n)]
            for i in places:
                left[i] -= times
            # Actual pieces take the places: runs of sequences in which each place has one length.
            own = {i: _draw(grouped[i], times * chosen[i - k]) for i in set(places)}
            while times:
                heads, wanted = [], {i: places.count(i) for i in own}
                run = times
                for i, n in wanted.items():
                    first = own[i][0]
                    run = min(run, first[2] // n) if first[2] >= n else 1
                for i, n in wanted.items():
                    while n:
                        first = own[i][0]
                        fit = min(n, first[2] // run)
                        for _ in range(fit):
                            heads.append((first[0], first[1]))
                            first[1] += run
                            first[2] -= run
                        n -= fit
                        if not first[2]:
                            own[i].pop(0)
                offset = 0
                for length, number in heads:
                    plan.append((length, number, run, sequences, offset))
                    offset += length
                release(capacity - offset, sequences, run)
                sequences += run
                times -= run

    # Short pieces, longest first, where they leave the least room.
    for length in sorted((x for x in counts if x <= capacity // SHORT), reverse=True):
        number, rest = 0, counts[length]
        while rest:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fresh = -(-rest // (capacity // length))
                release(capacity, sequences, fresh)
                sequences += fresh
                continue
            room = rooms[at]
            first, count = free[room].pop()
            if not free[room]:
                del free[room]
                rooms.pop(at)
            taken = min(count, rest)
            plan.append((length, number, taken, first, capacity - room))
            release(room - length, first, taken)
            if taken < count:
                release(room, first + taken, count - taken)
            number, rest = number + taken, rest - taken
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _draw(group: list[list[int]], count: int) -> list[list[int]]:
    """Take the next ``count`` pieces of a group, as [length, first number, how many]."""
    drawn = []
    while count:
        length, number, left = group[0]
        part = min(left, count)
        drawn.append([length, number, part])
        group[0][1] += part
        group[0][2] -= part
        if not group[0][2]:
            group.pop(0)
        count -= part
    return drawn


def places(plan: np.ndarray):
    """Column function: sequence and offset of the piece with a given length and number."""
    keys = plan[:, 0] << 48 | plan[:, 1]

    @arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (lengths, numbers))
        row = plan[np.searchsorted(keys, length << 48 | number, "right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 3] + number - row[:, 1]), pa.array(row[:, 4])], ["sequence_id", "offset"]
        )

    return place


def pack(pieces: DataFrame, keys: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Stored ``pieces`` with their ``sequence_id`` and ``offset``, by their column ``length``.

    ``keys`` tell pieces apart; equal rows get places of their own.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    blocks = 1 + max(counts.values()) // ROWS_PER_BLOCK
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "block").count()
    starts = starts.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "block").orderBy(*keys)
    numbered = dealt.withColumn("number", F.row_number().over(inside) - 1).join(starts, ["length", "block"])
    placed = numbered.withColumn("place", places(packing_plan(counts, capacity))("length", F.col("number") + F.col("before")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    A document is its text's ids and one closing id 0; a null text counts as
    empty.  Only documents longer than a sequence are cut.  Repeated rows are
    packed each.  An empty input gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        pieces = token_pieces(file.read(), capacity)
    cut = docs.select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")
    return pack(stored(cut, "token-pieces"), ["doc_id", "piece", "ids_crc32"], capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the documents goes among training sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
