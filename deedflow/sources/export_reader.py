"""A Spark data source that fetches the paged export, one task for each day.

Where the pages come from is a matter of the fetcher: :class:`LiveExport` asks the
export itself, :class:`StoredReplies` reads replies that were kept as files.  A
fetcher has one method, ``fetch(day)``, which yields the pages of a day as
:class:`Page`.  An error of any kind ends that day with an error page, and no other day.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import sys
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import Protocol

import pyarrow
import pyarrow.dataset
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from deedflow.schema import PAGE_SIZE, SOURCE_COLUMNS

PAGES_SCHEMA = (
    "page_id bigint, request_id bigint, request_day date, page_no int, fetched_at timestamp, http_status int, body string"
)
# Status of a page that could not be fetched at all.
NO_REPLY = 599


@dataclass
class Page:
    page_id: int
    request_id: int
    request_day: dt.date
    page_no: int
    fetched_at: dt.datetime
    http_status: int
    body: str


class PageFetcher(Protocol):
    def fetch(self, day: dt.date) -> Iterator[Page]: ...


class LiveExport:
    """Asks the export for a day, page by page, until a page is short or an error."""

    def __init__(self, url: str, page_size: int = PAGE_SIZE, timeout: float = 60):
        self.url, self.page_size, self.timeout = url, page_size, timeout

    def question(self, day: dt.date, skip: int) -> dict:
        """The request of one page: all transactions of the day, in order of their event time."""
        day_text = f"{day:%m/%d/%Y}"
        filters = ("P_GROUP_ID", "P_IS_OFFPLAN", "P_IS_FREE_HOLD", "P_AREA_ID", "P_USAGE_ID", "P_PROP_TYPE_ID")
        parameters = {"P_FROM_DATE": day_text, "P_TO_DATE": day_text, **dict.fromkeys(filters, "")}
        parameters |= {"P_TAKE": str(self.page_size), "P_SKIP": str(skip), "P_SORT": "INSTANCE_DATE_ASC"}
        return {"parameters": parameters, "command": "transactions", "labels": {c: c for c in SOURCE_COLUMNS}}

    def ask(self, question: dict) -> tuple[int, str]:
        """Status and body of one reply."""
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(self.url, json.dumps(question).encode(), headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")

    def fetch(self, day: dt.date) -> Iterator[Page]:
        started = dt.datetime.now(dt.timezone.utc)
        request_id = day.toordinal() * 10**10 + int(started.timestamp())
        for page_no in range(1000):
            status, body = self.ask(self.question(day, page_no * self.page_size))
            now = dt.datetime.now(dt.timezone.utc)
            yield Page(request_id * 1000 + page_no, request_id, day, page_no, now, status, body)
            if status != 200 or sum(1 for record in csv.reader(io.StringIO(body, newline="")) if record) <= self.page_size:
                return


class StoredReplies:
    """Reads replies kept as Parquet files in one folder for each day (``request_day=YYYY-MM-DD``)."""

    def __init__(self, folder: str):
        self.folder = folder

    def fetch(self, day: dt.date) -> Iterator[Page]:
        files, root = pyarrow.fs.FileSystem.from_uri(self.folder)
        path = f"{root}/request_day={day}"
        if files.get_file_info(path).type == pyarrow.fs.FileType.NotFound:
            return
        for batch in pyarrow.dataset.dataset(path, filesystem=files, format="parquet").to_batches():
            times = batch.column("fetched_at").cast(pyarrow.timestamp("us", "UTC")).to_pylist()
            for row, fetched_at in zip(batch.to_pylist(), times, strict=True):
                yield Page(**(row | {"request_day": day, "fetched_at": fetched_at}))


@dataclass
class _Day(InputPartition):
    day: dt.date


class _DayReader(DataSourceReader):
    def __init__(self, fetcher: PageFetcher, first: dt.date, last: dt.date):
        self.fetcher, self.first, self.last = fetcher, first, last

    def partitions(self) -> list[_Day]:
        return [_Day(self.first + dt.timedelta(days=k)) for k in range((self.last - self.first).days + 1)]

    def read(self, partition: _Day) -> Iterator[tuple]:
        page = None
        try:
            for page in self.fetcher.fetch(partition.day):
                yield astuple(page)
        except Exception as error:  # whatever stops a fetch, it concerns this day only
            number = partition.day.toordinal() * 10**10
            request_id, page_no, page_id = (page.request_id, page.page_no + 1, -page.page_id) if page else (-number, 0, -number)
            yield (page_id, request_id, partition.day, page_no, dt.datetime.now(dt.timezone.utc), NO_REPLY, f"{type(error).__name__}: {error}")


def export_pages(spark: SparkSession, fetcher: PageFetcher, first: dt.date, last: dt.date) -> DataFrame:
    """The pages of every day from ``first`` to ``last``, fetched in one task for each day.

    Each use of the result fetches again: store it before using it twice.
    """

    class ExportPages(DataSource):
        @classmethod
        def name(cls) -> str:
            return "deal_export"

        def schema(self) -> str:
            return PAGES_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return _DayReader(fetcher, first, last)

    spark.dataSource.register(ExportPages)
    return spark.read.format("deal_export").load()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
