"""Large loads store and shuffle each row as rarely as they can, with the same result.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from deedflow.operators import latest
from deedflow.operators.merge import MAX_BROADCAST_KEYS, without_keys
from deedflow.operators.typing import all_dimension_rows, dimension_rows, typed_fact
from deedflow.plans import staging
from deedflow.plans.models import FACT, refresh_fact
from deedflow.schema import DIMENSIONS, LANDED_SCHEMA, STAGING_SCHEMA
from deedflow.warehouse import job_warehouse

RUNS_SCHEMA = "run_id bigint, target_day date, started_at timestamp, run_trigger string"


def test_many_new_keys_do_not_shuffle_the_table(spark):
    target = spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    keys = spark.range(990, 3000).select(F.col("id").alias("k"))
    kept = without_keys(target, keys, "k", max_broadcast_rows=100)
    assert sorted(r["k"] for r in kept.collect()) == list(range(990))
    plan = kept._jdf.queryExecution().toString()
    assert "strategy=broadcast" in plan
    few_kept = without_keys(target, spark.range(500, 3000).select(F.col("id").alias("k")), "k", max_broadcast_rows=100)
    assert sorted(r["k"] for r in few_kept.collect()) == list(range(500))
    assert "strategy=broadcast" not in few_kept._jdf.queryExecution().toString()


def test_a_large_batch_is_stored_once(spark, monkeypatch):
    stored = []
    materialise = staging.materialise
    monkeypatch.setattr(staging, "materialise", lambda df, label: stored.append(label) or materialise(df, label))
    monkeypatch.setattr(staging, "fits_broadcast", lambda df: False)
    target = spark.createDataFrame([(7, "a", "x"), (9, "b", "x")], "id bigint, transaction_number string, payload string")
    batch = spark.createDataFrame([("b", "y"), ("c", "y"), ("d", "y")], "transaction_number string, payload string")
    rows = {r["transaction_number"]: r["id"] for r in staging.numbered_rows(target, batch, 9).collect()}
    assert stored == ["staged-rows"]
    assert rows["b"] == 9 and rows["c"] > 9 and rows["d"] > 9 and rows["c"] != rows["d"]


def test_winning_rows_of_a_large_load_are_not_found_twice(spark, monkeypatch):
    def counted(df):
        raise AssertionError("the batch was read to be counted")

    monkeypatch.setattr(staging, "fits_broadcast", counted)
    target = spark.createDataFrame([(7, "a", "x"), (9, "b", "x")], "id bigint, transaction_number string, payload string")
    batch = spark.createDataFrame([("b", "y"), ("c", "y")], "transaction_number string, payload string")
    rows = {r["transaction_number"]: r["id"] for r in staging.numbered_rows(target, batch, 9, most_rows=MAX_BROADCAST_KEYS + 1).collect()}
    assert rows["b"] == 9 and rows["c"] > 9


def test_a_load_writes_new_rows_once(spark, monkeypatch):
    runs = spark.createDataFrame([(1, dt.date(2025, 1, 1), dt.datetime(2025, 1, 2), "schedule")], RUNS_SCHEMA)
    row = {**dict.fromkeys(LANDED_SCHEMA.fieldNames()), "run_id": 1, "load_day": dt.date(2025, 1, 1), "page_no": 0, "INSTANCE_DATE": "2025-01-01"}
    landed = [{**row, "row_no": n, "TRANSACTION_NUMBER": f"T{n}"} for n in range(2, 30)]
    wh = job_warehouse(spark, "written-once")
    staged = [(n, f"T{n}", '{"INSTANCE_DATE": "2025-01-01"}', dt.datetime(2025, 1, 1), "x") for n in range(5)]
    wh.commit("stg", staging.STAGING, spark.createDataFrame(staged, STAGING_SCHEMA))
    wh.commit("dds", FACT, typed_fact(wh.table("stg", staging.STAGING)))
    commit, written = type(wh).commit, {}

    def counting(self, layer, name, df, *args, **named):
        written[name] = df.count()
        return commit(self, layer, name, df, *args, **named)

    monkeypatch.setattr(type(wh), "commit", counting)
    staging.apply_runs(wh, spark.createDataFrame(landed, LANDED_SCHEMA), runs, for_fact=True)
    refresh_fact(wh)
    for layer, name in [("stg", staging.STAGING), ("dds", FACT)]:
        assert written[name] == 2
        assert sorted(r[0] for r in wh.table(layer, name).select("transaction_number").collect()) == sorted(f"T{n}" for n in range(30))


def plan_nodes(plan):
    yield plan
    children = plan.children()
    for at in range(children.size()):
        yield from plan_nodes(children.apply(at))


def test_a_load_sorts_no_whole_rows_before_the_shuffle(spark):
    runs = spark.createDataFrame([(1, None, dt.datetime(2025, 1, 2), "schedule")], RUNS_SCHEMA)
    row = dict.fromkeys(LANDED_SCHEMA.fieldNames()) | {"run_id": 1, "TRANSACTION_NUMBER": "T1"}
    batch = staging.staging_batch(spark.createDataFrame([row], LANDED_SCHEMA), runs)
    sorted_early = [node for node in plan_nodes(batch._jdf.queryExecution().optimizedPlan()) if node.nodeName() == "WindowGroupLimit"]
    assert all(node.output().size() <= 2 for node in sorted_early)


@pytest.mark.parametrize("many", [0, 2, 100])
def test_last_wide_rows_are_the_last_rows(spark, monkeypatch, many):
    monkeypatch.setattr(latest, "MANY_ROWS", many)
    rows = [("a", 1, 1, "x"), ("a", 2, None, "x"), ("a", 2, 0, "last"), ("b", None, 5, "x"), ("b", 0, None, "last")]
    rows += [("c", 3, 3, "last")] * 4 + [("d", None, None, "last"), (None, 1, 1, "x"), (None, 2, 1, "last")]
    df = spark.createDataFrame(rows, "k string, run int, place int, v string")
    found = latest.last_wide_row_per_key(df, "k", ["run", "place"])
    assert found.columns == df.columns
    assert sorted((r["k"] or "", r["v"]) for r in found.collect()) == [(k, "last") for k in ("", "a", "b", "c", "d")]


def test_a_load_checks_values_without_parsing_its_payloads(spark, monkeypatch):
    def parsed(df):
        raise AssertionError("payloads were parsed")

    monkeypatch.setattr(staging, "typed_fact", parsed)
    runs = spark.createDataFrame([(1, dt.date(2025, 1, 1), dt.datetime(2025, 1, 2), "schedule")], RUNS_SCHEMA)
    row = {**dict.fromkeys(LANDED_SCHEMA.fieldNames()), "run_id": 1, "load_day": dt.date(2025, 1, 1), "page_no": 0, "row_no": 0}
    row |= {"TRANSACTION_NUMBER": "T1", "INSTANCE_DATE": "2025-01-01 10:00:00", "TRANS_VALUE": "1.50", "TOTAL_BUYER": "2.0"}
    for field, text, complaint in [("TRANS_VALUE", "much", "not a number"), ("TOTAL_BUYER", "2.5", "not an integer")]:
        wh = job_warehouse(spark, "unreadable")
        with pytest.raises(Exception, match=complaint):
            staging.apply_runs(wh, spark.createDataFrame([{**row, field: text}], LANDED_SCHEMA), runs, for_fact=True)
        assert wh.table("stg", staging.STAGING).count() == 0
    staging.apply_runs(wh, spark.createDataFrame([row], LANDED_SCHEMA), runs, for_fact=True)
    assert wh.table("stg", staging.STAGING).count() == 1


def test_each_value_is_read_once_per_row(spark):
    payloads = spark.createDataFrame([], STAGING_SCHEMA)
    plan = typed_fact(payloads)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("timestamp_ntz") <= 2 and plan.count("as decimal(28,10)") <= 6


def test_all_dimensions_come_from_one_read(spark):
    keys = list(dict.fromkeys(c.upper() for columns in DIMENSIONS.values() for c in columns))
    texts = [json.dumps({k: None if (row + at) % 5 == 0 else f"{k} {row % 3}" for at, k in enumerate(keys)}) for row in range(30)]
    payloads = spark.createDataFrame([(t,) for t in texts], "payload string").withColumn("load_micros", F.lit(0))
    found = all_dimension_rows(payloads)
    for name in DIMENSIONS:
        rows = sorted(str(tuple(r["fields"])) for r in found.where(F.col("dimension") == name).collect())
        assert rows == sorted(str(tuple(r)) for r in dimension_rows(payloads, name).collect())
        assert rows
