"""The warehouse as a stream over raw export pages.

Pages land in any order, with requests interleaved.  A request is complete once
its pages 0, 1, 2 and so on are there without a gap, up to the first failed or
short one.  Each micro-batch parses its new pages once, applies the requests that
they complete, and keeps the pages of all others in ``stg.waiting_pages``.

Requests may complete in another order than they were fetched in.  A staged row
therefore gives way only to a row of a later fetch, and the fact takes exactly the
rows that staging took, not those above a load time.  So tables don't depend on the
order of arrival, the division into batches or stops: they equal those of one load of
all complete requests.

Dimensions, marts and the cursor are derived from whole tables; that happens once
for each pass of the stream, not for each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators.merge import spread_for_cpu
from deedflow.operators.typing import dimension_rows, typed_fact, with_staging_extras
from deedflow.plans.cdm import refresh_marts
from deedflow.plans.models import FACT
from deedflow.plans.pages import OK, advance_page_cursor, fetched_requests, page_batch, page_source_id
from deedflow.plans.staging import STAGING, init_tables, upsert_staging
from deedflow.schema import DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA, PAGE_SIZE
from deedflow.sources.csv_pages import parsed_pages
from deedflow.sources.export_reader import PAGES_SCHEMA
from deedflow.sources.tables import table_path
from deedflow.streaming.ingest import held_rows, landed_stream
from deedflow.warehouse import Warehouse, job_warehouse, materialise

WAITING = "waiting_pages"
REQUESTS = "request_ledger"
# Which request each applied page belongs to: settles which of two rows loaded at the same time is later.
PAGE_REQUESTS = "page_requests"

REQUESTS_SCHEMA = (
    "request_id bigint, request_day date, pages bigint, first_fetched_at timestamp, failed boolean, "
    "rows_read bigint, loaded boolean"
)


def arrived_pages(pages: DataFrame) -> DataFrame:
    """New pages with their header and records in place of the body, parsed once and stored."""
    parsed = parsed_pages(spread_for_cpu(pages.where(F.col("http_status") == OK)))
    return materialise(pages.drop("body").join(parsed, on="page_id", how="left"), "arrived-pages")


def complete_requests(pages: DataFrame) -> DataFrame:
    """Requests whose pages are all there: request_id and last_page, the first failed or short page."""
    is_last = (F.col("http_status") != OK) | (F.coalesce(F.size("records"), F.lit(0)) < PAGE_SIZE)
    requests = pages.groupBy("request_id").agg(
        F.min(F.when(is_last, F.col("page_no"))).alias("last_page"), F.collect_set("page_no").alias("numbers")
    )
    read = F.size(F.filter("numbers", lambda number: number <= F.col("last_page")))
    return requests.where(read == F.col("last_page") + 1).select("request_id", "last_page")


def rows_to_apply(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` but those whose key staging has from a later request.

    Requests are ordered by load time and then number.  A row that staging has
    already is applied again, so that a batch repeated after a stop completes its work.
    """
    staged = wh.table("stg", STAGING).select(
        "transaction_number", F.col("source_loaded_at").alias("staged_at"), "ingestion_id"
    )
    held = batch.select("transaction_number", "source_loaded_at", "request_id").join(staged, on="transaction_number")
    held = held.where(F.col("staged_at") >= F.col("source_loaded_at"))
    known = wh.table("stg", PAGE_REQUESTS).withColumnRenamed("request_id", "staged_request")
    later = (F.col("staged_at") > F.col("source_loaded_at")) | (F.col("staged_request") > F.col("request_id"))
    outdated = held.join(known, on="ingestion_id", how="left").where(later).select("transaction_number")
    return batch.join(outdated, on="transaction_number", how="left_anti")


def init_page_tables(wh: Warehouse) -> None:
    """Create the tables that the stream merges into, if they are absent."""
    init_tables(wh)
    spark = wh.spark
    wh.create_if_absent("stg", REQUESTS, spark.createDataFrame([], REQUESTS_SCHEMA).schema)
    wh.create_if_absent("stg", PAGE_REQUESTS, spark.createDataFrame([], "ingestion_id string, request_id bigint").schema)
    wh.create_if_absent("dds", FACT, FACT_SCHEMA)


def apply_page_batch(wh: Warehouse, pages: DataFrame, batch_id: int) -> None:
    """Apply the requests that this micro-batch completes to staging and the fact, and hold back the rest.

    The ledger of requests comes after staging and the fact: a stop before it
    leaves the batch to be repeated, with the same result.  Pages of a request that
    the ledger has are ignored.
    """
    arrived = arrived_pages(pages)
    carried = held_rows(wh, batch_id, WAITING)
    waiting = arrived if carried is None else carried.drop("held_by").unionByName(arrived)
    waiting = waiting.join(wh.table("stg", REQUESTS).select("request_id"), on="request_id", how="left_anti")
    complete = materialise(complete_requests(waiting), "complete-requests")
    if not complete.isEmpty():
        ready = waiting.join(complete, on="request_id").where(F.col("page_no") <= F.col("last_page"))
        ready = materialise(ready.drop("last_page"), "ready-pages")
        parsed = ready.where(F.col("header").isNotNull()).select("page_id", "header", "records")
        rows, requests = fetched_requests(ready.drop("header", "records"), parsed)
        wh.merge("stg", PAGE_REQUESTS, ready.select(page_source_id().alias("ingestion_id"), "request_id"), "ingestion_id")
        winners = materialise(with_staging_extras(rows_to_apply(wh, page_batch(rows))), "page-winners")
        # Typed first: a value that the fact can't take fails the batch before staging changes.
        typed = wh.prepare("dds", FACT, typed_fact(winners))
        upsert_staging(wh, winners)
        wh.merge("dds", FACT, typed, "transaction_number", lambda fact: fact.select(*FACT_COLUMNS))
        wh.merge("stg", REQUESTS, requests, "request_id")
    held = waiting.join(complete, on="request_id", how="left_anti").withColumn("held_by", F.lit(batch_id).cast("bigint"))
    # What this batch took over stays beside it, for a repetition of the batch.
    wh.commit("stg", WAITING, held if carried is None else carried.unionByName(held))


def refresh_derived_tables(wh: Warehouse) -> None:
    """Rebuild the dimensions and marts, and set the cursor, from all that is loaded."""
    attributes = materialise(with_staging_extras(wh.table("stg", STAGING)).select("attrs").distinct(), "attributes")
    for name in DIMENSIONS:
        wh.commit("dds", name, dimension_rows(attributes, name))
    refresh_marts(wh, wh.table("dds", FACT))
    advance_page_cursor(wh, wh.table("stg", REQUESTS))


def run_page_stream(wh: Warehouse, stream: DataFrame, checkpoint: str) -> DataFrame:
    """Consume every page available now, refresh all tables and stop; returns the fact.

    Run it again for later pages, with the same warehouse and ``checkpoint``.
    """
    init_page_tables(wh)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            apply_page_batch(wh, batch, batch_id)

    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    refresh_derived_tables(wh)
    return wh.table("dds", FACT).select(*FACT_COLUMNS)


def streaming_page_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Build a warehouse from the folder's export pages, read as a stream; returns the fact."""
    wh = job_warehouse(spark, "page-stream", shared_layers=("cdm",))
    stream = landed_stream(spark, table_path(source, "feed_pages"), schema=PAGES_SCHEMA)
    return run_page_stream(wh, stream, f"{wh.root}/_checkpoint")
