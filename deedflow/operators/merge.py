"""Keyed merges for staging, the fact, the dimensions and workflow state.

All merges are joins, planned by Catalyst: adaptive execution turns a join
with a small side (a day's delta) into a broadcast join after measuring it,
and keeps a sort-merge join when both sides are large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def next_ids(existing_max: Column | int) -> Column:
    """Fresh ids above ``existing_max``: unique, stable under task retries.

    ``monotonically_increasing_id`` encodes the partition and the row
    position, so ids are unique without a global sort; gaps are allowed.
    """
    return F.lit(existing_max).cast("bigint") + F.lit(1) + F.monotonically_increasing_id()


def max_id(df: DataFrame, column: str = "id") -> int:
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


# A delta with at most this many rows and bytes has its keys broadcast, so the
# large table it merges into is streamed once and never shuffled.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BYTES = 128 << 20


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> bool:
    """Whether all of ``df``, as stored, is small enough to send to every executor.

    Measures the bytes of texts, as names may be long; other values take few.
    Counts where the rows are: a limit would first send up to ``max_rows`` of them to one task.
    """
    texts = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    size = sum(texts, F.lit(16 * len(df.columns)).cast("bigint"))
    rows, total = df.agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (total or 0) <= MAX_BROADCAST_BYTES


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    id_column: str = "id",
    max_broadcast_rows: int = MAX_BROADCAST_KEYS,
    id_ceiling: int | None = None,
) -> DataFrame:
    """Insert new keys and wholly replace the other columns of known keys.

    ``target`` has ``id_column``, ``key`` and the value columns; ``batch`` has
    ``key`` and the same value columns, at most one row per key.  A known key
    keeps its id; a new key gets an id unused by any other row.

    A batch of at most ``max_broadcast_rows`` rows (checked by counting it, so
    pass a stored batch) is merged by broadcasting its keys: target rows not
    in the batch pass through an anti-join, and the ids of known keys come
    from a semi-join on the narrow key and id columns; the target is never
    shuffled.  A larger batch is merged with a full outer join.

    ``id_ceiling``, when known, is at least the largest id in ``target`` and
    spares a scan of the id column.
    """
    values = [c for c in target.columns if c not in (id_column, key)]
    top = max_id(target, id_column) if id_ceiling is None else id_ceiling
    if fits_broadcast(batch.select(key), max_broadcast_rows):
        keys = F.broadcast(batch.select(key))
        kept = target.join(keys, on=key, how="left_anti").select(id_column, key, *values)
        return kept.unionByName(with_known_ids(target, batch.select(key, *values), key, top, id_column))
    incoming = batch.select(key, *values, F.lit(True).alias("_incoming"))
    joined = target.alias("t").join(incoming.alias("b"), on=key, how="full")
    picked = joined.select(
        F.col(f"t.{id_column}").alias("_old_id"),
        F.col(key),
        *[
            F.when(F.col("b._incoming"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
            for c in values
        ],
    )
    return picked.select(
        F.coalesce(F.col("_old_id"), next_ids(top)).alias(id_column), key, *values
    )


def with_known_ids(
    target: DataFrame, batch: DataFrame, key: str, top: int, id_column: str = "id", few: bool | None = None
) -> DataFrame:
    """``batch`` with the ids that its keys have in ``target``, and fresh ids above ``top`` for new keys.

    Reads only the key and the id of ``target``, and shuffles neither of them
    when the keys of the stored ``batch`` are small enough to broadcast.  ``few``
    says whether they are, where the caller knows it, and spares reading them.
    """
    known = target.select(key, F.col(id_column).alias("_old_id"))
    if fits_broadcast(batch.select(key)) if few is None else few:
        known = known.join(F.broadcast(batch.select(key)), on=key, how="left_semi")
    numbered = batch.join(known, on=key, how="left")
    return numbered.select(F.coalesce(F.col("_old_id"), next_ids(top)).alias(id_column), *batch.columns)


def replace_by_key(
    target: DataFrame, delta: DataFrame, key: str, max_broadcast_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Rows of ``target`` whose key is not in ``delta``, plus all of ``delta``.

    Pass stored tables: their keys are read more than once.
    """
    return without_keys(target, delta.select(key), key, max_broadcast_rows).unionByName(delta)


def without_keys(target: DataFrame, keys: DataFrame, key: str, max_broadcast_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``target`` whose key is not in ``keys``.

    At most ``max_broadcast_rows`` keys are broadcast, so the target is not
    shuffled.  Of more keys, only those that ``target`` has matter: a large load
    brings mostly new ones, and then the few others are broadcast.
    """
    if not fits_broadcast(keys, max_broadcast_rows):
        keys = target.select(key).join(keys, on=key, how="left_semi")
        if not fits_broadcast(keys, max_broadcast_rows):
            return target.join(keys, on=key, how="left_anti")
    return target.join(F.broadcast(keys), on=key, how="left_anti")


def replace_groups(stored: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """Replace every group of rows whose ``key`` occurs in ``fresh``.

    ``key`` names a group, not a row: a key in ``fresh`` keeps exactly the
    fresh rows, and a key absent from ``fresh`` keeps all its stored rows.
    """
    keys = fresh.select(key).distinct()
    if fits_broadcast(keys):
        keys = F.broadcast(keys)
    kept = stored.join(keys, on=key, how="left_anti")
    return kept.unionByName(fresh)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds few rows, ``max_rows`` at most, and few bytes.

    Above the bound the join is left to the planner (sort-merge, or a
    broadcast that adaptive execution chooses after measuring the side).
    Use it for sides whose size is bounded by something other than data
    volume, such as the number of load runs.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work.

    A scan yields one task per file split; a few large files give fewer
    tasks than cores, and JSON parsing would then run on a few cores.  Only
    then are rows redistributed round-robin; inputs already split into at
    least as many partitions as there are cores are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
