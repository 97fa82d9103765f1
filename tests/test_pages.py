"""Raw export pages: parsing, paging rules, audits and page loads.

All pages here are made up for the test: a full first page, a short second
page with another column order, an extra column and a mis-decoded byte-order
mark, a request that fails on its second page, a header-only request and an
error-only request.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deedflow.plans import pages

HEADER = ["TRANSACTION_NUMBER", "INSTANCE_DATE", "AREA_EN", "PROJECT_EN", "TOTAL_BUYER"]


def csv_text(header, rows, prefix=""):
    def cell(v):
        if any(ch in v for ch in ',"\r\n'):
            return '"' + v.replace('"', '""') + '"'
        return v

    lines = [prefix + ",".join(cell(h) for h in header)] + [",".join(cell(v) for v in r) for r in rows]
    return "\r\n".join(lines) + "\r\n"


def full_page(request, page):
    return [[f"R{request}-{page}-{i}", "2025-01-01 10:00:00", "Area A", "P1", "1"] for i in range(1000)]


def build_pages():
    special = [
        ["X-1", "2025-01-01T11:00:00+04:00", "Area, with comma", 'The "Quoted"\r\nTower', "2.0", "Off"],
        ["X-2", "2025-01-01", "NA", "", "null", ""],
        ["R1-0-5", "2025-01-01 12:00:00", "Area B", "P9", "3", "Extra"],
    ]
    reordered = ["PROJECT_EN", "TRANSACTION_NUMBER", "AREA_EN", "INSTANCE_DATE", "TOTAL_BUYER", "REG_TYPE_EN"]
    special_reordered = [[r[3], r[0], r[2], r[1], r[4], r[5]] for r in special]
    t0 = dt.datetime(2025, 1, 2, 1, 0, tzinfo=dt.timezone.utc)
    rows = [
        # request 1: full page, short page, then a page the fetcher never reads
        (1, 1, 0, 200, csv_text(HEADER, full_page(1, 0), "﻿")),
        (2, 1, 1, 200, csv_text(reordered, special_reordered, "ï»¿")),
        (3, 1, 2, 200, csv_text(HEADER, [["LATE-1", "2025-01-01 13:00:00", "A", "P", "1"]])),
        # request 2: full page, then an error page
        (4, 2, 0, 200, csv_text(HEADER, full_page(2, 0))),
        (5, 2, 1, 502, "<html><body><h1>502 Bad Gateway</h1></body></html>"),
        # request 3: header only
        (6, 3, 0, 200, csv_text(HEADER, [])),
        # request 4: error on the first page
        (7, 4, 0, 503, ""),
    ]
    table = pa.table(
        {
            "page_id": pa.array([r[0] for r in rows], pa.int64()),
            "request_id": pa.array([r[1] for r in rows], pa.int64()),
            "request_day": pa.array([dt.date(2025, 1, 1)] * len(rows), pa.date32()),
            "page_no": pa.array([r[2] for r in rows], pa.int32()),
            "fetched_at": pa.array([t0 + dt.timedelta(minutes=r[0]) for r in rows], pa.timestamp("us", tz="UTC")),
            "http_status": pa.array([r[3] for r in rows], pa.int32()),
            "body": pa.array([r[4] for r in rows], pa.string()),
        }
    )
    return table


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="run-pages-")
    pq.write_table(build_pages(), f"{path}/feed_pages.parquet")
    empty_staging = pa.table(
        {
            "id": pa.array([], pa.int64()),
            "transaction_number": pa.array([], pa.string()),
            "payload": pa.array([], pa.string()),
            "source_loaded_at": pa.array([], pa.timestamp("us")),
            "ingestion_id": pa.array([], pa.string()),
        }
    )
    pq.write_table(empty_staging, f"{path}/raw_deals.parquet")
    return path


def test_headers_are_cleaned(spark, folder):
    rows = {(r["page_id"], r["position"]): r for r in pages.clean_headers(spark, folder).collect()}
    assert rows[(1, 1)]["raw_name"] == "﻿TRANSACTION_NUMBER"
    assert rows[(1, 1)]["clean_name"] == "TRANSACTION_NUMBER"
    assert rows[(2, 1)]["raw_name"] == "ï»¿PROJECT_EN"
    assert rows[(2, 1)]["clean_name"] == "PROJECT_EN"
    assert rows[(2, 6)]["clean_name"] == "REG_TYPE_EN"
    assert 5 not in {k[0] for k in rows}


def test_colliding_names_fail(spark):
    path = tempfile.mkdtemp(prefix="run-pages-clash-")
    table = build_pages().slice(0, 1)
    body = csv_text(["AREA_EN", "AREA_ENé"], [["a", "b"]])
    table = table.set_column(6, "body", pa.array([body], pa.string()))
    pq.write_table(table, f"{path}/feed_pages.parquet")
    with pytest.raises(Exception):
        pages.clean_headers(spark, path).collect()


def test_cells_bind_by_name_and_keep_text(spark, folder):
    rows = {r["TRANSACTION_NUMBER"]: r for r in pages.csv_page_scan(spark, folder).collect()}
    x1 = rows["X-1"]
    assert x1["AREA_EN"] == "Area, with comma"
    assert x1["PROJECT_EN"] == 'The "Quoted"\r\nTower'
    assert x1["INSTANCE_DATE"] == "2025-01-01T11:00:00+04:00"
    assert x1["TOTAL_BUYER"] == "2.0"
    assert x1["REG_TYPE_EN"] == "Off"
    x2 = rows["X-2"]
    assert x2["AREA_EN"] is None and x2["PROJECT_EN"] is None and x2["TOTAL_BUYER"] is None
    assert x2["REG_TYPE_EN"] is None
    assert rows["R1-0-0"]["REG_TYPE_EN"] is None
    assert rows["R1-0-0"]["GROUP_EN"] is None


def test_fetcher_stops_at_short_page_and_drops_failed_requests(spark, folder):
    rows = pages.paged_source(spark, folder).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r["request_id"], []).append(r)
    assert set(by_request) == {1}
    assert len(by_request[1]) == 1003
    assert "LATE-1" not in {r["TRANSACTION_NUMBER"] for r in rows}
    assert sorted(r["row_no"] for r in by_request[1] if r["page_no"] == 1) == [0, 1, 2]


def test_request_audit(spark, folder):
    audit = {r["request_id"]: r for r in pages.request_audit(spark, folder).collect()}
    assert (audit[1]["pages"], audit[1]["failed"], audit[1]["rows_read"]) == (3, False, 1003)
    assert (audit[2]["pages"], audit[2]["failed"], audit[2]["rows_read"]) == (2, True, 0)
    assert (audit[3]["pages"], audit[3]["failed"], audit[3]["rows_read"]) == (1, False, 0)
    assert (audit[4]["pages"], audit[4]["failed"], audit[4]["rows_read"]) == (1, True, 0)
    assert audit[1]["first_fetched_at"].replace(tzinfo=None) == dt.datetime(2025, 1, 2, 1, 1)


def test_page_load(spark, folder):
    staged = {r["transaction_number"]: r for r in pages.page_load(spark, folder).collect()}
    assert len(staged) == 1002  # R1-0-5 arrives twice; the later page wins
    late = json.loads(staged["R1-0-5"]["payload"])
    assert late["AREA_EN"] == "Area B" and late["REG_TYPE_EN"] == "Extra"
    first = json.loads(staged["R1-0-0"]["payload"])
    assert "REG_TYPE_EN" not in first and first["TOTAL_BUYER"] == "1"
    assert json.loads(staged["X-2"]["payload"])["AREA_EN"] is None
    assert staged["X-1"]["source_loaded_at"] == dt.datetime(2025, 1, 2, 1, 1)
    assert staged["X-1"]["ingestion_id"] == staged["X-2"]["ingestion_id"] != staged["R1-0-0"]["ingestion_id"]
    assert len({r["id"] for r in staged.values()}) == 1002
