"""Exact per-group quantiles against a brute-force computation."""

from __future__ import annotations

import numpy as np

from deedflow.operators.quantiles import group_quantiles


def test_group_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    # Made-up values: one group holds most rows, others are small or tied.
    rows += [("hot", "t", float(v)) for v in rng.lognormal(8, 0.5, 6000)]
    rows += [("small", "t", float(v)) for v in rng.normal(100, 10, 7)]
    rows += [("tied", "u", 5.0) for _ in range(4)]
    rows += [("one", "u", 42.0)]
    df = spark.createDataFrame(rows, "g string, h string, v double").repartition(16)
    got = {
        (r["g"], r["h"]): r
        for r in group_quantiles(df, ["g", "h"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()
    }
    for key in {(g, h) for g, h, _ in rows}:
        values = np.array([v for g, h, v in rows if (g, h) == key])
        assert got[key]["n"] == len(values)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert np.isclose(got[key][name], np.percentile(values, p * 100, method="linear"), rtol=1e-12)
