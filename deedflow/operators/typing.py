"""Typed projection of staging payloads into the fact's columns."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.jsontext import payload_fields
from deedflow.functions.text import strict_decimal, strict_event_clock, strict_int
from deedflow.schema import DIMENSIONS, FACT_FIELDS

PAYLOAD_KEYS = tuple(key for _, key, _ in FACT_FIELDS if key)

# Payload keys the dimensions read, in a fixed order.
DIMENSION_KEYS = tuple(dict.fromkeys(c.upper() for columns in DIMENSIONS.values() for c in columns))

def load_micros(ts: F.Column) -> F.Column:
    """Microseconds from the epoch to a ``timestamp_ntz`` wall clock.

    Parquet skips row groups by min/max statistics on integer columns but
    not on ``timestamp_ntz`` ones, so staging keeps this copy of the load
    time for the fact's high-water-mark filter.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def with_staging_extras(staging: DataFrame) -> DataFrame:
    """Add the derived staging columns where they are missing.

    ``load_micros`` is the load time as an integer, and ``attrs`` holds the
    payload fields the dimensions read, so dimension builds scan narrow
    columns instead of parsing every payload.
    """
    out = staging
    if "load_micros" not in out.columns:
        out = out.withColumn("load_micros", load_micros(F.col("source_loaded_at")))
    if "attrs" not in out.columns:
        out = out.withColumn("attrs", payload_fields(F.col("payload"), DIMENSION_KEYS))
    return out


def typed_fact(staging: DataFrame) -> DataFrame:
    """One fact row per staging row.

    Payload keys are read by exact name (missing or JSON null gives null).
    The event time keeps its wall clock (offset dropped, a bare date at
    midnight); values and sizes are exact decimals; buyer and seller counts
    are integers, a zero fraction accepted.  A value that does not cast
    fails the job, so a bad row never reaches a written table.
    """
    fields = staging.select(
        "transaction_number",
        "source_loaded_at",
        "ingestion_id",
        payload_fields(F.col("payload"), PAYLOAD_KEYS).alias("_f"),
    )
    return fields.select(*[
        typed_value(F.col(f"_f.{key}"), key, kind).alias(name) if key else F.col(name) for name, key, kind in FACT_FIELDS
    ])


def typed_value(text: F.Column, key: str, kind: str) -> F.Column:
    """The value of a payload field as the fact has it; a text that does not cast fails the job."""
    readers = {"timestamp": strict_event_clock, "decimal": strict_decimal, "int": strict_int}
    return readers[kind](text, key) if kind in readers else text


def if_typed(value: F.Column) -> F.Column:
    """``value`` of rows that have the payload fields as columns; a field that the fact can't take fails the job.

    Fields that are read anyway cost little to check here, unlike payloads,
    which would have to be parsed again.
    """
    lost = [
        F.col(key).isNotNull() & typed_value(F.col(key), key, kind).isNull()
        for _, key, kind in FACT_FIELDS if key and kind != "text"
    ]
    # No text is ever lost, as it fails instead; asking makes sure that every field is read.
    return F.when(~reduce(or_, lost), value)


def dimension_rows(staging: DataFrame, dimension: str) -> DataFrame:
    """Full build of one dimension: distinct tuples whose key is not null.

    Tuples are compared exactly, nulls equal; the key may repeat with
    several tuples.  ``distinct`` aggregates partially before the shuffle.
    """
    columns = DIMENSIONS[dimension]
    keys = tuple(c.upper() for c in columns)
    if "attrs" in staging.columns:
        fields = staging.select(F.col("attrs").alias("_f"))
    else:
        fields = staging.select(payload_fields(F.col("payload"), keys).alias("_f"))
    return (
        fields.select(*[F.col(f"_f.{k}").alias(c) for k, c in zip(keys, columns)])
        .where(F.col(columns[0]).isNotNull())
        .distinct()
    )


def all_dimension_rows(staging: DataFrame) -> DataFrame:
    """``(dimension, fields)``: the rows of :func:`dimension_rows` for every dimension, from one read of ``staging``.

    Each dimension has few distinct rows, unlike their combinations, so almost
    nothing is left to shuffle.
    """
    rows = [
        F.struct(F.lit(name).alias("dimension"), F.array(*[F.col(f"attrs.{c.upper()}") for c in columns]).alias("fields"))
        for name, columns in DIMENSIONS.items()
    ]
    found = with_staging_extras(staging).select(F.explode(F.array(*rows)).alias("row")).select("row.*")
    return found.where(F.col("fields")[0].isNotNull()).distinct()
