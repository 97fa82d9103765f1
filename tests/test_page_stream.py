"""A warehouse streamed from pages equals one load of them, in any order of arrival and across stops.

All pages here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deedflow.plans import pipeline
from deedflow.schema import DIMENSIONS, FACT_COLUMNS
from deedflow.sources.export_reader import PAGES_SCHEMA
from deedflow.streaming import page_refresh
from deedflow.streaming.ingest import landed_stream
from deedflow.warehouse import job_warehouse

from tests.helpers import assert_same_rows, rows_of_spark

STAGED = ["transaction_number", "payload", "source_loaded_at", "ingestion_id"]
HEADER = "TRANSACTION_NUMBER,INSTANCE_DATE,AREA_EN,TRANS_VALUE"


def page(request, number, hour, keys, status=200):
    """Every deal names its request as its area, so a row shows which request it came from."""
    rows = [f"{key},2025-01-01 10:00:00,Area {request},{request}.5" for key in keys]
    fetched = dt.datetime(2025, 1, 2, hour, number, tzinfo=dt.timezone.utc)
    body = "\r\n".join([HEADER, *rows]) + "\r\n" if status == 200 else "<html>error</html>"
    return (request * 10 + number, request, dt.date(2025, 1, request), number, fetched, status, body)


def thousand(prefix):
    return [f"{prefix}-{i}" for i in range(1000)]


COMPLETE = [
    page(1, 0, 5, thousand("a")), page(1, 1, 5, ["shared", "only-1"]),
    page(2, 0, 3, ["shared", "a-7", "only-2"]),
    # Fetched at the same time as request 2: the greater number is the later one.
    page(3, 0, 3, ["only-2", "only-3"]),
    page(4, 0, 6, thousand("b")), page(4, 1, 6, [], status=502),
    page(5, 0, 7, []),
    # A row without a key rejects its request. The page after the short one is never read.
    page(6, 0, 8, ["shared", ",,"]), page(7, 0, 2, ["only-7"]), page(7, 1, 2, ["unread"]),
]
# The first page of request 8 and the end of request 9 never arrive.
INCOMPLETE = [page(8, 1, 9, ["shared"]), page(9, 0, 9, thousand("a"))]


def land(folder, pages, first):
    columns = list(zip(*pages))
    names = [field.split()[0] for field in PAGES_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.date32(), pa.int32(), pa.timestamp("us", tz="UTC"), pa.int32(), pa.string()]
    for i in range(len(pages)):
        cells = {n: pa.array([c[i]], t) for n, c, t in zip(names, columns, types)}
        path = os.path.join(folder, f"page-{first + i:03d}.parquet")
        pq.write_table(pa.table(cells), path)
        os.utime(path, (1_700_000_000 + first + i,) * 2)


def tables(wh):
    out = {"staging": rows_of_spark(wh.table("stg", "raw_deals"), STAGED)}
    out["fact"] = rows_of_spark(wh.table("dds", "fct_deals"), FACT_COLUMNS)
    out["settings"] = rows_of_spark(wh.table("stg", "wf_settings"), ["workflow_key", "workflow_settings"])
    out.update({name: rows_of_spark(wh.table("dds", name), columns) for name, columns in DIMENSIONS.items()})
    out.update({name: rows_of_spark(wh.table("cdm", name), wh.table("cdm", name).columns) for name in ("sales_volume", "top_areas")})
    return out


@pytest.fixture(scope="module")
def loaded_at_once(spark):
    wh = job_warehouse(spark, "pages-at-once")
    pipeline.build_from_pages(wh, spark.createDataFrame(COMPLETE, PAGES_SCHEMA))
    return tables(wh)


def assert_same_tables(wh, expected):
    found = tables(wh)
    for name, rows in expected.items():
        assert_same_rows(found[name], rows)


@pytest.mark.parametrize("seed, files_per_batch", [(1, 3), (2, 5)])
def test_any_order_and_division_gives_the_tables_of_one_load(spark, loaded_at_once, seed, files_per_batch):
    pages = COMPLETE + INCOMPLETE
    random.Random(seed).shuffle(pages)
    landing = tempfile.mkdtemp(prefix="run-pages-")
    wh = job_warehouse(spark, "page-stream")
    half = len(pages) // 2
    for first, part in ((0, pages[:half]), (half, pages[half:])):
        land(landing, part, first)
        stream = landed_stream(spark, landing, files_per_batch=files_per_batch, schema=PAGES_SCHEMA)
        page_refresh.run_page_stream(wh, stream, f"{wh.root}/_checkpoint")
    assert_same_tables(wh, loaded_at_once)
    areas = {row[0]: row[1] for row in rows_of_spark(wh.table("dds", "fct_deals"), ["transaction_number", "area_en"])}
    assert areas["shared"] == areas["a-7"] == "Area 1"
    assert areas["only-2"] == "Area 3"
    assert "b-1" not in areas and "unread" not in areas


def test_a_stop_between_staging_and_fact_loses_nothing(spark, loaded_at_once, monkeypatch):
    landing = tempfile.mkdtemp(prefix="run-pages-")
    land(landing, COMPLETE[::-1], 0)
    wh = job_warehouse(spark, "page-stream")
    stream = landed_stream(spark, landing, files_per_batch=6, schema=PAGES_SCHEMA)

    merge = wh.merge

    def stop_at_the_fact(layer, name, *args):
        if layer == "dds":
            raise RuntimeError("stopped for the test")
        return merge(layer, name, *args)

    with monkeypatch.context() as patch:
        patch.setattr(wh, "merge", stop_at_the_fact)
        with pytest.raises(Exception, match="stopped for the test"):
            page_refresh.run_page_stream(wh, stream, f"{wh.root}/_checkpoint")
    assert wh.table("stg", "raw_deals").count() > 0
    page_refresh.run_page_stream(wh, stream, f"{wh.root}/_checkpoint")
    assert_same_tables(wh, loaded_at_once)
