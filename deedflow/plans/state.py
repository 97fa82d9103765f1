"""Workflow state: keyed JSON documents in ``stg.wf_settings``.

Each workflow keeps one JSON document under a unique key.  Documents are
stored as canonical text (keys sorted at every depth, ``", "`` and ``": "``
separators, non-ASCII kept, numbers as written), so equal documents have
equal text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.jsontext import canonical_json, canonical_json_with_field
from deedflow.operators.latest import last_per_key
from deedflow.operators.merge import upsert_by_key
from deedflow.schema import LAYERS, LOAD_WORKFLOW_KEY, SETTINGS_SCHEMA
from deedflow.sources.tables import read_table
from deedflow.warehouse import job_warehouse

SETTINGS_TABLE = "wf_settings"


def check_layer(layer: str) -> None:
    """Workflow state lives in one of the warehouse layers."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {', '.join(LAYERS)}")


def cursor_text(day_column) -> F.Column:
    """The cursor value for a load day: ``YYYY-MM-DDT00:00:00+00:00``."""
    return F.concat(F.date_format(day_column, "yyyy-MM-dd"), F.lit("T00:00:00+00:00"))


def upsert_documents(settings: DataFrame, documents: DataFrame) -> DataFrame:
    """Insert or wholly replace documents by ``workflow_key``.

    ``documents`` has ``workflow_key`` and ``workflow_settings`` (any JSON
    text, stored canonically), at most one row per key.  Existing keys keep
    their id; untouched rows stay byte for byte.
    """
    batch = documents.select(
        "workflow_key", canonical_json(F.col("workflow_settings")).alias("workflow_settings")
    )
    merged = upsert_by_key(settings.select(*SETTINGS_SCHEMA.fieldNames()), batch, "workflow_key")
    return merged.select(*SETTINGS_SCHEMA.fieldNames())


def set_document_field(settings: DataFrame, workflow_key: str, field: str, value: DataFrame) -> DataFrame:
    """Set one top-level string field of a workflow's document.

    ``value`` is a DataFrame with at most one row and one string column
    ``value``; with no row, the settings are returned unchanged.  Other keys
    of the document keep their values; the document is created when absent.
    """
    current = settings.where(F.col("workflow_key") == F.lit(workflow_key)).select(
        "workflow_key", "workflow_settings"
    )
    change = value.select(F.lit(workflow_key).alias("workflow_key"), F.col("value"))
    updated = change.join(current, on="workflow_key", how="left").select(
        "workflow_key",
        canonical_json_with_field(F.col("workflow_settings"), F.lit(field), F.col("value")).alias(
            "workflow_settings"
        ),
    )
    merged = upsert_by_key(settings.select(*SETTINGS_SCHEMA.fieldNames()), updated, "workflow_key")
    return merged.select(*SETTINGS_SCHEMA.fieldNames())


def lookup(settings: DataFrame, keys: DataFrame) -> DataFrame:
    """State documents of the requested workflow keys, or nulls when absent."""
    requested = keys.select("workflow_key").distinct()
    return requested.join(settings, on="workflow_key", how="left").select(
        "workflow_key",
        F.col("id").isNotNull().alias("found"),
        "id",
        "workflow_settings",
    )


# ---------------------------------------------------------------- jobs


def canonical_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every workflow state document rewritten as canonical JSON text."""
    settings = read_table(spark, source, SETTINGS_TABLE)
    return settings.select("workflow_key", canonical_json(F.col("workflow_settings")).alias("canonical"))


def settings_lookup(
    spark: SparkSession,
    source: str,
    layer: str = "stg",
    keys: Iterable[str] = ("deals_origin_to_stg_workflow", "Deals_Origin_To_Stg_Workflow", "no_such_workflow"),
) -> DataFrame:
    """Find the given workflows' state in one layer, or report them missing."""
    check_layer(layer)
    settings = read_table(spark, source, SETTINGS_TABLE)
    wanted = spark.createDataFrame([(k,) for k in keys], "workflow_key string")
    return lookup(settings, wanted)


def settings_upsert(
    spark: SparkSession,
    source: str,
    changes: Iterable[tuple[str, str]] = (
        (LOAD_WORKFLOW_KEY, '{"last_loaded_ts": "2025-12-31T00:00:00+00:00"}'),
        ("fct_deals_refresh_workflow", '{"mark": "2025-12-31 01:00:00"}'),
        (LOAD_WORKFLOW_KEY, '{"last_loaded_ts": "2026-01-01T00:00:00+00:00", "note": "café"}'),
    ),
) -> DataFrame:
    """Insert or replace workflow documents; the last change per key wins.

    The new settings table is written as one version and swapped in
    atomically.
    """
    ordered = spark.createDataFrame(
        [(i, k, d) for i, (k, d) in enumerate(changes)], "seq int, workflow_key string, workflow_settings string"
    )
    latest = last_per_key(ordered, "workflow_key", ["seq"]).drop("seq")
    wh = job_warehouse(spark, "settings-upsert")
    settings = wh.attach("stg", SETTINGS_TABLE, f"{source.rstrip('/')}/{SETTINGS_TABLE}.parquet")
    return wh.commit("stg", SETTINGS_TABLE, upsert_documents(settings, latest))


__all__ = [
    "check_layer",
    "cursor_text",
    "upsert_documents",
    "set_document_field",
    "lookup",
    "canonical_documents",
    "settings_lookup",
    "settings_upsert",
]
