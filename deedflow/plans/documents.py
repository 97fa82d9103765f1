"""Deals as JSON documents, for applications that read documents instead of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.sources.tables import read_table

SHORT_ESCAPES = {"\n": r"\n", "\r": r"\r", "\t": r"\t", "\b": r"\b", "\f": r"\f"}


def _json_value(field: T.StructField) -> Column:
    """A column as JSON text, with control characters still as they are."""
    value = F.col(field.name)
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        text = F.concat(F.lit('"'), F.date_format(value, "yyyy-MM-dd HH:mm:ss"), F.lit('"'))
    elif isinstance(field.dataType, T.StringType):
        escaped = F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
        text = F.concat(F.lit('"'), escaped, F.lit('"'))
    elif isinstance(field.dataType, T.DecimalType) and field.dataType.scale > 0:
        text = F.regexp_replace(value.cast("string"), r"\.0*$|(\.\d*[1-9])0+$", "$1")
        text = F.when(value == 0, "0").otherwise(text)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("null"))


def _escape_controls(text: Column) -> Column:
    """Control characters as JSON escapes; most texts have none and are left alone."""
    escaped = text
    for code in range(32):
        escaped = F.replace(escaped, F.lit(chr(code)), F.lit(SHORT_ESCAPES.get(chr(code), f"\\u{code:04x}")))
    return F.when(text.rlike(r"[\x00-\x1f]"), escaped).otherwise(text)


def json_object(df: DataFrame, leave_out: tuple[str, ...] = ()) -> Column:
    """Each row of ``df`` as one JSON object, with sorted keys, nulls and plain decimal numbers."""
    fields = sorted((f for f in df.schema.fields if f.name not in leave_out), key=lambda f: f.name)
    members = [F.concat(F.lit(f'"{f.name}": '), _json_value(f)) for f in fields]
    return _escape_controls(F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}")))


def documents_of(fact: DataFrame) -> DataFrame:
    """One document per project with its deals inside, by event time and then transaction number.

    Deals without a project are in no document.  A document is one value, so a
    project's deals must fit in 2 GB of text, about three million deals.
    """
    deals = fact.where(F.col("project_en").isNotNull()).select(
        "project_en", F.struct("instance_date", "transaction_number", json_object(fact, ("project_en",)).alias("deal")).alias("deal")
    )
    projects = deals.groupBy("project_en").agg(
        F.count(F.lit(1)).alias("deals"), F.array_sort(F.collect_list("deal")).getField("deal").alias("texts")
    )
    name = projects.select("project_en")
    closing = F.concat(F.lit("], "), F.substring(json_object(name), 2, 2**31 - 1))
    return projects.select(
        "project_en", "deals", F.concat(F.lit('{"deals": ['), F.array_join("texts", ", "), closing).alias("document")
    )


def project_documents(spark: SparkSession, source: str) -> DataFrame:
    """One JSON document per building project with all its deals nested inside."""
    return documents_of(read_table(spark, source, "fct_deals"))
