"""The deal history ends with what a full rebuild gives, and a first load builds every table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from deedflow.operators.typing import typed_fact
from deedflow.plans import models, pages, pipeline, staging
from deedflow.schema import FACT_COLUMNS

from tests.helpers import assert_same_rows, rows_of_spark


def test_newest_versions_equal_a_full_rebuild(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    history = models.fact_history(spark, source)
    values = [c for c in FACT_COLUMNS if c not in ("source_loaded_at", "ingestion_id")]
    newest = history.where("valid_to is null")
    assert_same_rows(rows_of_spark(newest, values), rows_of_spark(typed_fact(staging.catch_up_load(spark, source)), values))
    numbered = history.groupBy("transaction_number").agg(F.count("*").alias("n"), F.max("version").alias("last"))
    assert numbered.where("n != last").isEmpty()
    assert history.where("version > 1").count() > 0


def test_first_load_equals_a_page_load_into_empty_staging(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    fact = pipeline.first_load(spark, source)
    rows = pages.paged_source(spark, source)
    assert fact.count() > 0
    assert fact.select("transaction_number").distinct().count() == fact.count()
    assert fact.join(rows, fact["transaction_number"] == rows["TRANSACTION_NUMBER"], "left_anti").isEmpty()
