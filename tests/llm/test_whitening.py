"""Whitened vectors against numpy.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from deedflow.llm.whitening import whitened


def test_components_equal_a_plain_decomposition(spark):
    draw = np.random.default_rng(4)
    rows = [(k, [float(v) for v in vector]) for k, vector in enumerate(draw.standard_normal((1300, 6)) @ draw.standard_normal((6, 6)))]
    rows += [(5000 + k, rows[7][1]) for k in range(600)] + [(None, rows[8][1])]
    odd = [(9000, None), (9001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (9002, [math.nan] * 6), (9003, [math.inf] * 6), (9004, []), (9005, [1.0]), (9006, [1e300] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").selectExpr("*", "1 as x", "2 as row", "3 as block")
    found = whitened(frame.repartition(3), components=4).collect()
    assert len(found) == 4 * len(rows)

    x = np.floor(np.array([v for _, v in rows]) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (fit * n - sums) / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    deviations = ((x * n - sums) ** 2).sum(1)
    place = {key: k for k, (key, _) in enumerate(rows)}
    signs: dict[int, set] = {}
    for r in found:
        k, c = place[r["id"]], -r["component"]
        expected = (x[k] - sums / n) @ directions[:, c] / math.sqrt(values[c])
        assert (r["n"], r["deviation"]) == (n, deviations[k])
        assert math.isclose(abs(r["whitened"]), abs(expected), rel_tol=1e-6, abs_tol=1e-8)
        assert math.isclose(r["explained"], values[c] / values.sum(), rel_tol=1e-9)
        assert r["identity_error"] < 1e-9
        if abs(expected) > 1e-6:
            signs.setdefault(c, set()).add(r["whitened"] * expected > 0)
    assert all(len(s) == 1 for s in signs.values())


def test_vectors_without_variance_and_without_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<float>")
    found = whitened(frame).collect()
    assert sorted((r["id"], r["component"], r["n"], r["deviation"], r["whitened"]) for r in found) == [
        (1, 1, 1, 0, None), (1, 2, 1, 0, None), (2, 1, 1, 0, None), (2, 2, 1, 0, None)
    ]
    assert whitened(frame.limit(0)).collect() == []
    assert whitened(frame.limit(0)).columns == whitened(frame).columns
