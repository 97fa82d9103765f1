"""Days fetched through the export reader.  All pages and transactions are made up for the tests."""

from __future__ import annotations

import datetime as dt

from deedflow.plans import pages
from deedflow.sources.export_reader import LiveExport, Page, export_pages
from deedflow.sources.tables import read_table
from deedflow.warehouse import job_warehouse

FIRST = dt.date(2025, 3, 1)
HEADER = "TRANSACTION_NUMBER,INSTANCE_DATE,AREA_EN\r\n"


def rows(*keys: str) -> str:
    return HEADER + "".join(f"{key},2025-03-01 10:00:00,Area\r\n" for key in keys)


class ScriptedExport:
    """Replies by day: each request is a list of (status, body), or an error to raise."""

    def __init__(self, days: dict[int, list]):
        self.days = days

    def fetch(self, day):
        for k, request in enumerate(self.days.get((day - FIRST).days, [])):
            request_id = day.toordinal() * 10 + k
            for page_no, reply in enumerate(request):
                if isinstance(reply, Exception):
                    raise reply
                at = dt.datetime(2025, 4, 1, 0, k, page_no, tzinfo=dt.timezone.utc)
                yield Page(request_id * 10 + page_no, request_id, day, page_no, at, *reply)


def test_a_failed_fetch_costs_only_itself(spark):
    full = rows(*(f"F-{k}" for k in range(1000)))
    export = ScriptedExport(
        {
            0: [[(200, rows("A", "B", "A"))]],
            1: [[(200, full), (502, "bad gateway")], [(200, rows("B", "C"))]],
            2: [[(200, full), ConnectionError("line is down")]],
            3: [[(200, HEADER)]],
            5: [[(200, rows("D", ""))], [(503, "")]],
            6: [[(200, full), (200, rows("C", "E"))]],
        }
    )
    wh = job_warehouse(spark, "backfill-test")
    report = pages.backfill(wh, export, FIRST, FIRST + dt.timedelta(days=6))
    assert [tuple(r)[1:] for r in report.orderBy("day").collect()] == [
        (1, 0, "loaded", 3, 2, 0),
        (2, 1, "loaded", 2, 1, 1),
        (1, 1, "failed", 0, 0, 0),
        (1, 0, "empty", 0, 0, 0),
        (0, 0, "unserved", 0, 0, 0),
        (2, 2, "failed", 0, 0, 0),
        (1, 0, "loaded", 1002, 1001, 1),
    ]
    assert wh.table("stg", "raw_deals").count() == 1004


def test_one_task_fetches_one_day(spark):
    export = ScriptedExport({k: [[(200, rows(f"K{k}"))]] for k in range(30)})
    found = export_pages(spark, export, FIRST, FIRST + dt.timedelta(days=29))
    assert found.rdd.getNumPartitions() == 30
    assert found.count() == 30


def test_the_live_export_is_asked_until_a_short_page(monkeypatch):
    asked = []

    def ask(self, question):
        asked.append(question["parameters"])
        return 200, rows(*(["x"] * (3 if len(asked) < 3 else 1)))

    monkeypatch.setattr(LiveExport, "ask", ask)
    found = list(LiveExport("http://export.example", page_size=3).fetch(FIRST))
    assert [p["P_SKIP"] for p in asked] == ["0", "3", "6"]
    assert {p["P_FROM_DATE"] for p in asked} == {"03/01/2025"}
    assert [p.page_no for p in found] == [0, 1, 2] and len({p.page_id for p in found}) == 3


def test_new_keys_add_up_to_the_growth_of_staging(spark, sf001):
    report = pages.backfill_days(spark, sf001).collect()
    known, loaded = read_table(spark, sf001, "raw_deals"), pages.page_load(spark, sf001)
    assert sum(r["inserted"] for r in report) == loaded.count() - known.count() > 0
    days = [r["day"] for r in report]
    assert len(set(days)) == len(days) == (max(days) - min(days)).days + 1
