"""Reports from daily summaries against exact figures of the deals."""

from __future__ import annotations

import math
import os

import pytest
from deedflow.plans.daily_summaries import REPORTS, period_report

from tests.conftest import duck

EXACT = """
SELECT area_en, count(*), CAST(sum(trans_value) AS DECIMAL(38, 10)), count(DISTINCT project_en),
       list(CAST(trans_value AS DOUBLE) / CAST(actual_area AS DOUBLE)) FILTER (trans_value IS NOT NULL AND actual_area > 0)
FROM fct_deals WHERE CAST(instance_date AS DATE) BETWEEN ? AND ? AND (? = '' OR group_en = ?) GROUP BY area_en
"""


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_reports_keep_their_bounds(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    found = {(r["date_from"], r["date_to"], r["group_filter"], r["area_en"]): r for r in period_report(spark, source).collect()}
    con = duck(source)
    expected = 0
    for first, last, group in REPORTS:
        for area, deals, value, projects, prices in con.execute(EXACT, [first, last, group, group]).fetchall():
            row = found[first, last, group, area]
            expected += 1
            assert (row["deals"], row["total_value"]) == (deals, value)
            assert abs(row["approx_projects"] - projects) <= max(2, 0.05 * projects)
            if not prices:
                assert row["approx_median"] is None
                continue
            prices.sort()
            low, high = prices[math.floor(0.48 * (len(prices) - 1))], prices[math.ceil(0.52 * (len(prices) - 1))]
            assert low * (1 - 1e-9) <= row["approx_median"] <= high * (1 + 1e-9)
    assert len(found) == expected > 0
