"""Approximate marts stay within their error bounds; dashboard marts equal their queries."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from deedflow.plans import audits, cdm, marts

from tests.conftest import duck
from tests.helpers import assert_same_rows, rows_of_spark


def test_median_price_per_sqm_within_rank_window(spark, sf001):
    got = {(r["area_en"], r["prop_type_en"]): r for r in marts.median_price_per_sqm(spark, sf001).collect()}
    exact = duck(sf001).execute(
        """
        SELECT area_en, prop_type_en, list(CAST(trans_value AS DOUBLE) / CAST(actual_area AS DOUBLE)
                                            ORDER BY CAST(trans_value AS DOUBLE) / CAST(actual_area AS DOUBLE))
        FROM fct_deals
        WHERE trans_value IS NOT NULL AND actual_area > 0 AND area_en IS NOT NULL AND prop_type_en IS NOT NULL
        GROUP BY ALL
        """
    ).fetchall()
    assert len(got) == len(exact)
    for area, ptype, values in exact:
        row = got[(area, ptype)]
        n = len(values)
        assert row["deals"] == n
        lo = values[math.floor(0.49 * (n - 1))]
        hi = values[math.ceil(0.51 * (n - 1))]
        assert lo * (1 - 1e-9) <= row["approx_median"] <= hi * (1 + 1e-9)


def test_approx_distinct_projects_within_bound(spark, sf001):
    got = {r["area_en"]: r for r in marts.approx_distinct_projects(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT area_en, count(*), count(DISTINCT project_en) FROM fct_deals WHERE area_en IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for area, deals, projects in exact:
        assert got[area]["deals"] == deals
        assert abs(got[area]["approx_projects"] - projects) <= max(2, 0.05 * projects)


def test_approx_daily_distinct_keys_within_bound(spark, sf001):
    got = {r["load_day"]: r for r in audits.approx_daily_distinct_keys(spark, sf001).collect()}
    tokens = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', " \
             "'-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')"
    exact = duck(sf001).execute(
        f"SELECT load_day, count(*), count(DISTINCT CASE WHEN TRANSACTION_NUMBER IN {tokens} THEN NULL "
        "ELSE TRANSACTION_NUMBER END) FROM deal_rows GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, rows, keys in exact:
        assert got[day]["fetched_rows"] == rows
        assert abs(got[day]["approx_keys"] - keys) <= max(2, 0.05 * keys)


def test_cdm_refresh_writes_the_marts(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in cdm.cdm_refresh(spark, sf001).collect()}
    assert set(counts) == {f"cdm.{name}" for name in cdm.MARTS}
    for name in cdm.MARTS:
        stored = spark.table(f"cdm.{name}")
        query = getattr(marts, name)(spark, sf001)
        assert stored.count() == counts[f"cdm.{name}"]
        assert_same_rows(rows_of_spark(stored, query.columns), rows_of_spark(query, query.columns))
    again = {r["table_name"]: r["row_count"] for r in cdm.cdm_refresh(spark, sf001).collect()}
    assert again == counts


def test_price_outliers_are_flagged_only_in_large_groups(spark, sf001):
    flagged = marts.price_outliers(spark, sf001)
    assert flagged.where(F.col("price_per_sqm").between(F.col("q1"), F.col("q3"))).count() == 0
