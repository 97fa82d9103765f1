"""Single-run loads and the cursor job on the test tables."""

from __future__ import annotations

import datetime as dt
import json
import os

from deedflow.plans import audits, staging

from tests.conftest import TABLES

import duckdb

COLUMNS = ["transaction_number", "payload", "source_loaded_at", "ingestion_id"]


def duck_for_run(folder, run_id):
    """DuckDB views of the tables with the landed rows limited to one run."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        where = f" WHERE run_id = {run_id}" if name == "deal_rows" else ""
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}'){where}")
    return con


def test_catch_up_keeps_ids_unique_and_stable(spark, sf001):
    got = staging.catch_up_load(spark, sf001).collect()
    before = {r[0]: r[1] for r in duckdb.sql(f"SELECT transaction_number, id FROM '{sf001}/raw_deals.parquet'").fetchall()}
    ids = [r["id"] for r in got]
    assert len(ids) == len(set(ids))
    assert all(r["id"] == before[r["transaction_number"]] for r in got if r["transaction_number"] in before)


def test_advance_cursor_matches_timeline(spark, sf001):
    settings = {r["workflow_key"]: r for r in staging.advance_cursor(spark, sf001).collect()}
    timeline = sorted(audits.cursor_timeline(spark, sf001).collect(), key=lambda r: r["started_at"])
    doc = json.loads(settings["deals_origin_to_stg_workflow"]["workflow_settings"])
    assert doc["last_loaded_ts"] == f"{timeline[-1]['cursor_day'].isoformat()}T00:00:00+00:00"
    original = {r[0]: r for r in duckdb.sql(f"SELECT workflow_key, id, workflow_settings FROM '{sf001}/wf_settings.parquet'").fetchall()}
    for key, (_, rid, text) in original.items():
        assert settings[key]["id"] == rid
        if key != "deals_origin_to_stg_workflow":
            assert settings[key]["workflow_settings"] == text


def test_stored_ceiling_and_mark_match_scans(spark, sf0001):
    from pyspark.sql import functions as F

    from deedflow.plans import pipeline
    from deedflow.plans.models import FACT, MARK
    from deedflow.plans.staging import ID_CEILING
    from deedflow.sources.tables import landed_rows, read_table

    wh = pipeline.seeded_warehouse(spark, sf0001, "properties")
    runs = read_table(spark, sf0001, "load_runs")
    first = sorted(tuple(r) for r in pipeline.run_cycle(wh, landed_rows(spark, sf0001), runs).collect())
    ceiling = int(wh.property("stg", "raw_deals", ID_CEILING))
    assert ceiling >= wh.table("stg", "raw_deals").agg(F.max("id")).first()[0]
    mark = wh.table("dds", FACT).agg(F.max("source_loaded_at")).first()[0]
    assert wh.property("dds", FACT, MARK) == mark.isoformat()
    second = sorted(tuple(r) for r in pipeline.run_cycle(wh, landed_rows(spark, sf0001), runs).collect())
    assert second == first
