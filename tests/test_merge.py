"""Keyed merges give the same rows whichever join strategy they use."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deedflow.operators.merge import replace_by_key, replace_groups, upsert_by_key


def _target(spark):
    # Made-up staged rows and an incoming batch with updates and new keys.
    return spark.createDataFrame(
        [(1, "A", "a1"), (2, "B", "b1"), (5, "C", "c1"), (9, "D", "d1")], "id bigint, k string, v string"
    )


def _batch(spark):
    return spark.createDataFrame([("B", "b2"), ("E", "e1"), ("F", None), ("D", "d1")], "k string, v string")


def test_upsert_strategies_agree(spark):
    results = []
    for bound in (0, 1000):
        rows = upsert_by_key(_target(spark), _batch(spark), "k", max_broadcast_rows=bound).collect()
        results.append(rows)
        by_key = {r["k"]: r for r in rows}
        assert {k: r["v"] for k, r in by_key.items()} == {"A": "a1", "B": "b2", "C": "c1", "D": "d1", "E": "e1", "F": None}
        assert (by_key["A"]["id"], by_key["B"]["id"], by_key["C"]["id"], by_key["D"]["id"]) == (1, 2, 5, 9)
        assert by_key["E"]["id"] > 9 and by_key["F"]["id"] > 9
        assert len({r["id"] for r in rows}) == len(rows)


def test_replace_strategies_agree(spark):
    delta = spark.createDataFrame([(None, "B", "b2"), (None, "E", "e1")], "id bigint, k string, v string")
    expected = {("A", "a1"), ("B", "b2"), ("C", "c1"), ("D", "d1"), ("E", "e1")}
    for bound in (0, 1000):
        rows = replace_by_key(_target(spark), delta, "k", max_broadcast_rows=bound).collect()
        assert {(r["k"], r["v"]) for r in rows} == expected


def test_group_replace_keeps_absent_groups(spark):
    stored = spark.createDataFrame([("A", "x"), ("A", "y"), ("B", "z")], "k string, t string")
    fresh = spark.createDataFrame([("A", "y"), ("A", "w"), ("C", None)], "k string, t string")
    rows = {(r["k"], r["t"]) for r in replace_groups(stored, fresh, "k").collect()}
    assert rows == {("A", "y"), ("A", "w"), ("B", "z"), ("C", None)}


_tuples = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "a", "A "]), st.sampled_from(["x", "y", None])), max_size=8)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(_tuples, _tuples)
def test_group_replace_equals_brute_force(spark, stored_rows, fresh_rows):
    stored_rows = sorted(set(stored_rows), key=str)
    fresh_rows = sorted(set(fresh_rows), key=str)
    stored = spark.createDataFrame(stored_rows, "k string, t string")
    fresh = spark.createDataFrame(fresh_rows, "k string, t string")
    fresh_keys = {k for k, _ in fresh_rows}
    expected = {r for r in stored_rows if r[0] not in fresh_keys} | set(fresh_rows)
    got = [(r["k"], r["t"]) for r in replace_groups(stored, fresh, "k").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
