"""The set-based load equals applying runs one at a time, row by row."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deedflow.plans.staging import apply_runs
from deedflow.warehouse import job_warehouse

from tests.helpers import landed_frame

KEYS = ["K1", "K2", "K3", "K4"]

# Made-up landed cells: a key (or a missing one), an event time (or an
# unreadable one) and a value.
cell = st.fixed_dictionaries(
    {
        "TRANSACTION_NUMBER": st.sampled_from(KEYS + ["NA"]),
        "INSTANCE_DATE": st.sampled_from(["2025-01-01 10:00:00", "2025-01-02", "2025-01-03T01:02:03+04:00", "bad"]),
        "TRANS_VALUE": st.sampled_from(["1", "2.0", "", "3.5"]),
    }
)
run_rows = st.lists(cell, min_size=0, max_size=5)
scenario = st.tuples(
    st.lists(run_rows, min_size=1, max_size=4),
    st.lists(st.sampled_from(KEYS), unique=True, max_size=3),
)


def sequential(initial, runs):
    """Brute force: apply each run's rows in order, skipping invalid runs."""
    state = dict(initial)
    for run_id, rows in runs:
        if any(r["TRANSACTION_NUMBER"] == "NA" or r["INSTANCE_DATE"] == "bad" for r in rows):
            continue
        for r in rows:
            state[r["TRANSACTION_NUMBER"]] = (r["TRANS_VALUE"] or None, run_id)
    return state


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(scenario)
def test_set_based_load_equals_sequential(spark, data):
    runs_rows, initial_keys = data
    wh = job_warehouse(spark, "property")
    initial = [(i + 1, k, json.dumps({"TRANSACTION_NUMBER": k, "TRANS_VALUE": "old"}), dt.datetime(2024, 1, 1), None)
               for i, k in enumerate(initial_keys)]
    wh.commit("stg", "raw_deals", spark.createDataFrame(
        initial, "id bigint, transaction_number string, payload string, source_loaded_at timestamp_ntz, ingestion_id string"))
    wh.commit("stg", "wf_settings", spark.createDataFrame([], "id bigint, workflow_key string, workflow_settings string"))
    # Run ids deliberately do not follow start order.
    run_ids = [10 * (len(runs_rows) - i) for i in range(len(runs_rows))]
    starts = [dt.datetime(2025, 2, 1 + i, 1) for i in range(len(runs_rows))]
    runs = spark.createDataFrame(
        [(rid, dt.date(2025, 1, 1), start, "schedule") for rid, start in zip(run_ids, starts)],
        "run_id bigint, target_day date, started_at timestamp, run_trigger string",
    )
    landed = [
        {"run_id": rid, "page_no": i // 2, "row_no": i % 2, **r}
        for rid, rows in zip(run_ids, runs_rows)
        for i, r in enumerate(rows)
    ]
    if landed:
        apply_runs(wh, landed_frame(spark, landed), runs)
    got = {r["transaction_number"]: r for r in wh.table("stg", "raw_deals").collect()}
    expected = sequential({k: ("old", None) for k in initial_keys}, list(zip(run_ids, runs_rows)))
    assert set(got) == set(expected)
    by_run = dict(zip(run_ids, starts))
    for key, (value, run_id) in expected.items():
        payload = json.loads(got[key]["payload"])
        assert payload["TRANS_VALUE"] == value
        if run_id is not None:
            assert got[key]["source_loaded_at"] == by_run[run_id]
    ids = [r["id"] for r in got.values()]
    assert len(ids) == len(set(ids))
    for i, k in enumerate(initial_keys):
        assert got[k]["id"] == i + 1
