"""Workflow state documents: upsert, lookup and cursor updates."""

from __future__ import annotations

import datetime as dt

import pytest

from deedflow.plans import state
from deedflow.plans.staging import advance_load_cursor
from deedflow.sources.tables import read_table
from deedflow.warehouse import Warehouse, new_job_root


def test_settings_upsert_last_write_wins(spark, sf001):
    before = {r["workflow_key"]: r for r in read_table(spark, sf001, "wf_settings").collect()}
    after = {r["workflow_key"]: r for r in state.settings_upsert(spark, sf001).collect()}
    assert after["deals_origin_to_stg_workflow"]["workflow_settings"] == (
        '{"last_loaded_ts": "2026-01-01T00:00:00+00:00", "note": "café"}'
    )
    assert after["deals_origin_to_stg_workflow"]["id"] == before["deals_origin_to_stg_workflow"]["id"]
    assert after["fct_deals_refresh_workflow"]["workflow_settings"] == '{"mark": "2025-12-31 01:00:00"}'
    assert after["fct_deals_refresh_workflow"]["id"] not in {r["id"] for r in before.values()}
    for key, row in before.items():
        if key != "deals_origin_to_stg_workflow":
            assert after[key]["workflow_settings"] == row["workflow_settings"]
            assert after[key]["id"] == row["id"]


def test_lookup_matches_keys_exactly(spark, sf001):
    rows = {r["workflow_key"]: r for r in state.settings_lookup(spark, sf001).collect()}
    assert rows["deals_origin_to_stg_workflow"]["found"] is True
    assert rows["Deals_Origin_To_Stg_Workflow"]["found"] is False
    assert rows["no_such_workflow"]["id"] is None


def test_unknown_layer_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        state.settings_lookup(spark, sf001, layer="raw")


def _settings_wh(spark, rows):
    wh = Warehouse(spark, new_job_root(spark, "state-test"), {"stg": "st_stg", "dds": "st_dds", "cdm": "st_cdm"})
    wh.commit("stg", "wf_settings", spark.createDataFrame(rows, "id bigint, workflow_key string, workflow_settings string"))
    return wh


def _loaded(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, target_day date, started_at timestamp, rows_fetched bigint")


def test_cursor_keeps_other_keys_and_can_move_back(spark):
    doc = '{"owner": "équipe", "last_loaded_ts": "2025-02-01T00:00:00+00:00", "m": {"b": 1, "a": 2.0}}'
    wh = _settings_wh(spark, [(7, "deals_origin_to_stg_workflow", doc), (9, "other", '{"x": 1}')])
    runs = _loaded(
        spark,
        [
            (1, dt.date(2025, 2, 3), dt.datetime(2025, 2, 4, 1), 5),
            (2, dt.date(2025, 1, 10), dt.datetime(2025, 2, 5, 1), 3),  # a backfill started later
            (3, dt.date(2025, 2, 4), dt.datetime(2025, 2, 6, 1), 0),  # no rows: cursor stays
        ],
    )
    out = {r["workflow_key"]: r for r in advance_load_cursor(wh, runs).collect()}
    assert out["deals_origin_to_stg_workflow"]["workflow_settings"] == (
        '{"last_loaded_ts": "2025-01-10T00:00:00+00:00", "m": {"a": 2.0, "b": 1}, "owner": "équipe"}'
    )
    assert out["deals_origin_to_stg_workflow"]["id"] == 7
    assert out["other"]["workflow_settings"] == '{"x": 1}'


def test_cursor_document_is_created_when_missing(spark):
    wh = _settings_wh(spark, [(4, "other", '{"x": 1}')])
    runs = _loaded(spark, [(1, dt.date(2025, 3, 1), dt.datetime(2025, 3, 2, 1), 2)])
    out = {r["workflow_key"]: r for r in advance_load_cursor(wh, runs).collect()}
    assert out["deals_origin_to_stg_workflow"]["workflow_settings"] == '{"last_loaded_ts": "2025-03-01T00:00:00+00:00"}'
    assert out["deals_origin_to_stg_workflow"]["id"] != 4


def test_no_loaded_run_leaves_cursor(spark):
    wh = _settings_wh(spark, [(1, "deals_origin_to_stg_workflow", '{"last_loaded_ts": "2025-02-01T00:00:00+00:00"}')])
    runs = _loaded(spark, [(1, dt.date(2025, 3, 1), dt.datetime(2025, 3, 2, 1), 0)])
    out = advance_load_cursor(wh, runs).collect()
    assert out[0]["workflow_settings"] == '{"last_loaded_ts": "2025-02-01T00:00:00+00:00"}'
