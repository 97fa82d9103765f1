"""Jobs over raw export pages: parsing, request audits and page loads.

A request fetches one export day page by page.  Reading stops after the
first page with fewer than 1,000 records; if a page read up to that point is
an HTTP error, the whole request yields nothing.  Successful requests load
into staging like landed runs: validated as a whole, last row per key wins,
and the request's first fetch time is the load time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.functions.text import is_readable_event_time, null_if_token, page_uuid, utc_wall_clock
from deedflow.operators.latest import last_per_key
from deedflow.plans.staging import STAGING, STAGING_COLUMNS, advance_load_cursor, init_tables, seed, upsert_staging
from deedflow.schema import EVENT_TIME, KEY, PAGE_SIZE, SOURCE_COLUMNS
from deedflow.sources.csv_pages import PAGE_COLUMNS, page_headers, page_records, parsed_pages
from deedflow.sources.export_reader import PageFetcher, StoredReplies, export_pages
from deedflow.sources.tables import read_table
from deedflow.warehouse import Warehouse, job_warehouse, materialise, new_job_root

OK = 200


def _ok_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("http_status") == OK)


def stored_pages(pages: DataFrame) -> DataFrame:
    """All 200 pages, parsed once and stored for reuse."""
    return materialise(parsed_pages(_ok_pages(pages)), "parsed-pages")


def read_pages(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every page with request status: whether the fetcher reads it, and failure.

    Adds ``records`` (data records of a 200 page), ``is_read`` (page_no up to
    the first short or failed page of its request) and ``request_failed``.
    """
    counts = parsed.select("page_id", F.size("records").alias("records"))
    sized = pages.drop("body").join(counts, on="page_id", how="left").withColumn(
        "records", F.when(F.col("http_status") == OK, F.coalesce(F.col("records"), F.lit(0)))
    )
    stops = (F.col("http_status") != OK) | (F.col("records") < PAGE_SIZE)
    per_request = sized.groupBy("request_id").agg(
        F.min(F.when(stops, F.col("page_no"))).alias("_stop_page"),
        F.count(F.lit(1)).alias("pages"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    flagged = sized.join(per_request, on="request_id").withColumn(
        "is_read", F.col("_stop_page").isNull() | (F.col("page_no") <= F.col("_stop_page"))
    )
    failed = flagged.groupBy("request_id").agg(
        F.bool_or(F.col("is_read") & (F.col("http_status") != OK)).alias("request_failed")
    )
    return flagged.join(failed, on="request_id")


def fetched_rows(status: DataFrame, parsed: DataFrame) -> DataFrame:
    """Records the fetcher returns: read pages (see ``read_pages``) of requests that did not fail."""
    taken = status.where(F.col("is_read") & ~F.col("request_failed"))
    taken = taken.select("page_id", "request_id", "request_day", "page_no", "first_fetched_at")
    return page_records(parsed.join(taken, on="page_id"))


def request_summary(status: DataFrame) -> DataFrame:
    """One row per request, failed and empty ones included, with the rows that the fetcher reads."""
    failed = F.first("request_failed")
    read = F.sum(F.when(F.col("is_read"), F.col("records")).otherwise(0))
    return status.groupBy("request_id").agg(
        F.first("request_day").alias("request_day"),
        F.first("pages").cast("bigint").alias("pages"),
        F.first("first_fetched_at").alias("first_fetched_at"),
        failed.alias("failed"),
        F.when(failed, F.lit(0)).otherwise(read).cast("bigint").alias("rows_read"),
    )


# ---------------------------------------------------------------- jobs


def clean_headers(spark: SparkSession, source: str) -> DataFrame:
    """Raw and cleaned header names of every fetched page; collisions fail."""
    pages = _ok_pages(read_table(spark, source, "feed_pages"))
    return page_headers(pages)


def csv_page_scan(spark: SparkSession, source: str) -> DataFrame:
    """Every record of every 200 page, bound to columns by header name."""
    pages = _ok_pages(read_table(spark, source, "feed_pages"))
    return page_records(parsed_pages(pages)).select("page_id", "row_no", *PAGE_COLUMNS)


def paged_source(spark: SparkSession, source: str) -> DataFrame:
    """Records of each request as the fetcher reads them, page by page."""
    pages = read_table(spark, source, "feed_pages")
    parsed = stored_pages(pages)
    rows = fetched_rows(read_pages(pages, parsed), parsed)
    return rows.select("request_id", "request_day", "page_no", "row_no", *SOURCE_COLUMNS)


def request_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per request: pages, first fetch, failure and records the fetcher reads."""
    pages = read_table(spark, source, "feed_pages")
    sizes = parsed_pages(_ok_pages(pages))
    return request_summary(read_pages(pages, sizes))


# Requests apply in order of their first fetch.
REQUEST_ORDER = ("first_fetched_at", "request_id")


def fetched_requests(pages: DataFrame, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of all requests that load, and every request with its outcome.

    A request loads nothing if it failed or has a row that lacks a key or has an
    unreadable event time.  ``parsed`` has the parsed 200 pages, if stored already.
    """
    if parsed is None:
        parsed = stored_pages(pages)
    status = materialise(read_pages(pages, parsed), "page-status")
    rows = fetched_rows(status, parsed)
    invalid = F.col(KEY).isNull() | ~is_readable_event_time(F.col(EVENT_TIME))
    rejected = rows.where(invalid).select("request_id").distinct()
    requests = request_summary(status).join(rejected.withColumn("rejected", F.lit(True)), on="request_id", how="left")
    requests = materialise(
        requests.withColumn("loaded", ~F.col("failed") & F.col("rejected").isNull()).drop("rejected"), "requests"
    )
    return rows.join(requests.where("loaded").select("request_id"), on="request_id", how="left_semi"), requests


def page_source_id() -> Column:
    """The ingestion id that all rows of a page share."""
    return page_uuid(F.lit("feed_pages"), F.col("page_id"))


def page_batch(rows: DataFrame, order: tuple[str, ...] = REQUEST_ORDER) -> DataFrame:
    """The winning row of every key over requests applied in ``order``, as staging rows with their request.

    The payload holds every cleaned column of the row's page.
    """
    winners = last_per_key(rows, KEY, [*order, "page_no", "row_no"])
    # A record may be shorter or longer than its header: missing cells are null, surplus ones have no name.
    cells = F.filter(
        F.zip_with("header", "cells", lambda name, cell: F.struct(name.alias("key"), null_if_token(cell).alias("value"))),
        lambda e: e["key"].isNotNull(),
    )
    return winners.select(
        F.col(KEY).alias("transaction_number"),
        F.to_json(F.map_from_entries(cells)).alias("payload"),
        utc_wall_clock(F.col("first_fetched_at")).alias("source_loaded_at"),
        page_source_id().alias("ingestion_id"),
        "request_id",
    )


def apply_pages(wh: Warehouse, pages: DataFrame, for_fact: bool = False) -> DataFrame:
    """Load successful requests into staging, in order of their first fetch.

    Writes ``stg.raw_deals`` and then ``stg.request_ledger``, which has every
    request with the rows read for it; returns the latter.
    """
    init_tables(wh)
    rows, requests = fetched_requests(pages)
    upsert_staging(wh, page_batch(rows), for_fact)
    return wh.commit("stg", "request_ledger", requests)


def backfill(wh: Warehouse, fetcher: PageFetcher, first: dt.date, last: dt.date) -> DataFrame:
    """Fetch every day from ``first`` to ``last`` and load it, in calendar order; one row per day says what came of it.

    A failed fetch changes nothing and stops neither the day's other fetches nor
    other days.  All days are merged into staging at once, with the result of
    loading one after the other.  Also writes the report, ``stg.backfill_days``.
    """
    init_tables(wh)
    rows, requests = fetched_requests(materialise(export_pages(wh.spark, fetcher, first, last), "fetched-pages"))
    # A key is new on its first day, unless staging has it; on later days it is replaced.
    keys = rows.groupBy(F.col(KEY).alias("transaction_number"), "request_day").agg(F.lit(1).alias("one"))
    known = wh.table("stg", STAGING).select("transaction_number", F.lit(True).alias("staged"))
    earlier = F.row_number().over(Window.partitionBy("transaction_number").orderBy("request_day")) > 1
    changed = keys.join(known, on="transaction_number", how="left").withColumn("replaces", F.col("staged").isNotNull() | earlier)
    changed = changed.groupBy(F.col("request_day").alias("day")).agg(
        F.count_if(~F.col("replaces")).alias("inserted"), F.count_if("replaces").alias("replaced")
    )
    fetches = requests.groupBy(F.col("request_day").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~F.col("loaded")).alias("failed_fetches"),
        F.sum(F.when(F.col("loaded"), F.col("rows_read")).otherwise(0)).alias("rows_fetched"),
    )
    days = wh.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    status = (
        F.when(F.col("fetches").isNull(), "unserved").when(F.col("fetches") == F.col("failed_fetches"), "failed")
        .when(F.col("rows_fetched") > 0, "loaded").otherwise("empty")
    )
    count = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("fetches", "failed_fetches", "rows_fetched", "inserted", "replaced")}
    report = days.join(fetches, on="day", how="left").join(changed, on="day", how="left").select(
        "day", count["fetches"], count["failed_fetches"], status.alias("status"), count["rows_fetched"], count["inserted"], count["replaced"]
    )
    report = materialise(report, "backfill-report")
    upsert_staging(wh, page_batch(rows, ("request_day", *REQUEST_ORDER)))
    return wh.commit("stg", "backfill_days", report)


def advance_page_cursor(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Set the load cursor to the day of the last loaded request that had rows."""
    loaded = requests.where("loaded").select(
        F.col("request_day").alias("target_day"),
        F.col("first_fetched_at").alias("started_at"),
        F.col("request_id").alias("run_id"),
        F.col("rows_read").alias("rows_fetched"),
    )
    return advance_load_cursor(wh, loaded)


def page_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the export pages into the staging table of ``source``; return staging."""
    wh = job_warehouse(spark, "page-load")
    seed(wh, source, {STAGING: "stg"})
    apply_pages(wh, read_table(spark, source, "feed_pages"))
    return wh.table("stg", STAGING).select(*STAGING_COLUMNS)


def backfill_days(spark: SparkSession, source: str) -> DataFrame:
    """Backfill all days of the kept export replies into staging, and report each day's outcome.

    The replies are laid out by day first, as the reader's stand-in for the live export.
    """
    replies = read_table(spark, source, "feed_pages")
    wh = job_warehouse(spark, "backfill")
    seed(wh, source, {STAGING: "stg"})
    first, last = replies.agg(F.min("request_day"), F.max("request_day")).first()
    if first is None:
        first, last = dt.date(1970, 1, 2), dt.date(1970, 1, 1)
    folder = f"{new_job_root(spark, 'export-replies')}/days"
    replies.repartition("request_day").write.partitionBy("request_day").parquet(folder)
    return backfill(wh, StoredReplies(folder), first, last)
