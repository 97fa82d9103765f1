"""Three loads in a row, checked table by table after each load.

The export rows are made up for the test.  Run 1 fetches two pages (T1
twice, the later copy wins), run 2 updates T2 and T3 and adds T4, run 3
fetches nothing.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from deedflow.plans.models import refresh_dimensions, refresh_fact
from deedflow.plans.staging import apply_runs
from deedflow.warehouse import Warehouse, new_job_root

from tests.helpers import landed_frame

RUNS = [
    (1, dt.date(2025, 1, 1), dt.datetime(2025, 1, 2, 1, 0, 0), "schedule"),
    (2, dt.date(2025, 1, 2), dt.datetime(2025, 1, 3, 1, 0, 0), "schedule"),
    (3, dt.date(2025, 1, 3), dt.datetime(2025, 1, 4, 1, 0, 0), "schedule"),
]


def row(run, page, r, key, when, area=None, metro=None, project=None, ptype=None, subtype=None, value=None, size=None, buyer=None):
    return {
        "run_id": run, "page_no": page, "row_no": r, "TRANSACTION_NUMBER": key, "INSTANCE_DATE": when,
        "AREA_EN": area, "NEAREST_METRO_EN": metro, "PROJECT_EN": project, "PROP_TYPE_EN": ptype,
        "PROP_SB_TYPE_EN": subtype, "TRANS_VALUE": value, "ACTUAL_AREA": size, "TOTAL_BUYER": buyer,
    }


LANDED = {
    1: [
        row(1, 0, 0, "T1", "2025-01-01 09:00:00", "A", "M1", "P1", "Unit", "Flat", "1000000.50", "100", "1"),
        row(1, 0, 1, "T2", "2025-01-01 10:00:00", "A", "M2", None, "Unit", "Office", "2000000", "0", "2.0"),
        row(1, 1, 0, "T3", "2025-01-01 11:00:00", "B", None, "P2", "Land", None, "500000", "80", None),
        row(1, 1, 1, "T1", "2025-01-01 12:00:00", "A", "M1", "P1", "Unit", "Flat", "1100000", "100", "1"),
    ],
    2: [
        row(2, 0, 0, "T2", "2025-01-02 08:00:00", "A", "M1", None, "Unit", "Office", "2100000", "0", "2"),
        row(2, 0, 1, "T3", "2025-01-02 09:00:00", "C", None, "P2", "Land", None, "500000", None, None),
        row(2, 1, 0, "T4", "2025-01-02 10:00:00", None, None, None, None, None, "750000", "50", "1"),
    ],
    3: [],
}


@pytest.fixture(scope="module")
def states(spark):
    """Table contents after each of the three loads."""
    wh = Warehouse(spark, new_job_root(spark, "scenario"), {"stg": "scn_stg", "dds": "scn_dds", "cdm": "scn_cdm"})
    empty = spark.createDataFrame([], "id bigint, transaction_number string, payload string, source_loaded_at timestamp_ntz, ingestion_id string")
    wh.commit("stg", "raw_deals", empty)
    wh.commit("stg", "wf_settings", spark.createDataFrame([], "id bigint, workflow_key string, workflow_settings string"))
    runs = spark.createDataFrame(RUNS, "run_id bigint, target_day date, started_at timestamp, run_trigger string")
    out = []
    landed_so_far = []
    for run in (1, 2, 3):
        landed_so_far += LANDED[run]
        apply_runs(wh, landed_frame(spark, landed_so_far), runs)
        refresh_fact(wh)
        refresh_dimensions(wh)
        out.append(
            {
                "staging": {r["transaction_number"]: r for r in wh.table("stg", "raw_deals").collect()},
                "fact": {r["transaction_number"]: r for r in wh.table("dds", "fct_deals").collect()},
                "areas": {(r[0], r[1]) for r in wh.table("dds", "dm_areas").collect()},
                "projects": {(r[0], r[2]) for r in wh.table("dds", "dm_projects").collect()},
                "types": {(r[0], r[1]) for r in wh.table("dds", "dm_property_types").collect()},
                "settings": wh.table("stg", "wf_settings").collect(),
                "ledger": wh.table("stg", "load_ledger").collect(),
            }
        )
    return out


def test_keys_after_each_load(states):
    assert set(states[0]["staging"]) == {"T1", "T2", "T3"}
    assert set(states[1]["staging"]) == {"T1", "T2", "T3", "T4"}
    assert set(states[2]["staging"]) == set(states[1]["staging"])
    for state in states:
        assert set(state["fact"]) == set(state["staging"])


def test_fact_values(states):
    def total(state):
        return sum(r["trans_value"] for r in state["fact"].values())

    assert total(states[0]) == decimal.Decimal("3600000")
    assert total(states[1]) == decimal.Decimal("4450000")
    assert total(states[2]) == decimal.Decimal("4450000")
    assert states[0]["fact"]["T3"]["actual_area"] == decimal.Decimal("80")
    assert states[1]["fact"]["T3"]["actual_area"] is None
    assert states[0]["fact"]["T2"]["total_buyer"] == 2
    assert states[0]["fact"]["T1"]["instance_date"] == dt.datetime(2025, 1, 1, 12, 0, 0)


def test_last_arrival_wins_within_run(states):
    assert states[0]["fact"]["T1"]["trans_value"] == decimal.Decimal("1100000")


def test_ids_survive_updates(states):
    first = {k: r["id"] for k, r in states[0]["staging"].items()}
    for k, i in first.items():
        assert states[1]["staging"][k]["id"] == i
        assert states[2]["staging"][k]["id"] == i
    ids = [r["id"] for r in states[1]["staging"].values()]
    assert len(set(ids)) == len(ids)


def test_dimensions(states):
    assert states[0]["areas"] == {("A", "M1"), ("A", "M2"), ("B", None)}
    assert states[1]["areas"] == {("A", "M1"), ("B", None), ("C", None)}
    assert states[0]["projects"] == {("P1", "A"), ("P2", "B")}
    assert states[1]["projects"] == {("P1", "A"), ("P2", "C")}
    expected_types = {("Land", None), ("Unit", "Flat"), ("Unit", "Office")}
    assert states[0]["types"] == expected_types
    assert states[1]["types"] == expected_types
    assert states[2]["areas"] == states[1]["areas"]


def test_cursor(states):
    def cursor(state):
        (doc,) = [r["workflow_settings"] for r in state["settings"] if r["workflow_key"] == "deals_origin_to_stg_workflow"]
        return doc

    assert cursor(states[0]) == '{"last_loaded_ts": "2025-01-01T00:00:00+00:00"}'
    assert cursor(states[1]) == '{"last_loaded_ts": "2025-01-02T00:00:00+00:00"}'
    assert cursor(states[2]) == cursor(states[1])


def test_lineage(states):
    staged = states[1]["staging"]
    assert staged["T2"]["source_loaded_at"] == dt.datetime(2025, 1, 3, 1, 0, 0)
    assert staged["T1"]["source_loaded_at"] == dt.datetime(2025, 1, 2, 1, 0, 0)
    # Rows of one page share an ingestion id; other pages get another.
    assert staged["T2"]["ingestion_id"] == staged["T3"]["ingestion_id"]
    assert staged["T4"]["ingestion_id"] != staged["T2"]["ingestion_id"]
    assert len(staged["T4"]["ingestion_id"]) == 36


def test_ledger_records_each_run_once(states):
    assert sorted(r["run_id"] for r in states[2]["ledger"]) == [1, 2]
