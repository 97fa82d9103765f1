"""Raw CSV export pages: header cleaning and record parsing.

Each fetched page is a CSV text with a header and CRLF line ends; quoted
fields may hold commas, doubled quotes and line breaks.  Pages are parsed
independently and one at a time on the executors (``mapInPandas``), which only
splits them into cells.  Spark binds the cells to columns by cleaned header
name, so pages with different column orders agree, and maps null tokens.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.text import null_if_token
from deedflow.schema import EXTRA_COLUMNS, SOURCE_COLUMNS

# The functions of this module run inside Python workers; ship them with each
# task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters removed from header names: everything but ASCII letters and
# digits, space and . , - / _  (this also removes a byte-order mark, plain
# or mis-decoded).  The same class is valid in Python and Java regexes.
HEADER_JUNK = r"[^0-9a-zA-Z.,\-/_ ]"

PAGE_COLUMNS: tuple[str, ...] = SOURCE_COLUMNS + EXTRA_COLUMNS

_JUNK = re.compile(HEADER_JUNK)

PARSED_SCHEMA = "page_id bigint, header array<string>, records array<array<string>>"


def clean_name(name: str) -> str:
    return _JUNK.sub("", name)


def _parsed_pages(header_only: bool):
    """Parses one page at a time: its raw header and, unless ``header_only``, its records."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page_id, body in zip(batch["page_id"], batch["body"]):
                lines = (record for record in csv.reader(io.StringIO(body or "", newline="")) if record)
                header = next(lines, None)
                if header is None:
                    continue
                names = [clean_name(name) for name in header]
                if len(set(names)) != len(names):
                    raise ValueError(f"page {page_id}: cleaned header names collide: {names}")
                records = [] if header_only else list(lines)
                yield pd.DataFrame({"page_id": [page_id], "header": [header], "records": [records]})

    return parse


def parsed_pages(pages: DataFrame, header_only: bool = False) -> DataFrame:
    """Raw header and data records of each page with a header; colliding cleaned names fail the job."""
    return pages.select("page_id", "body").mapInPandas(_parsed_pages(header_only), PARSED_SCHEMA)


def cleaned(name: Column) -> Column:
    return F.regexp_replace(name, HEADER_JUNK, "")


def page_headers(pages: DataFrame) -> DataFrame:
    """One row per page and header position: page_id, position, raw_name, clean_name."""
    names = parsed_pages(pages, header_only=True).select("page_id", F.posexplode("header").alias("at", "raw_name"))
    return names.select("page_id", (F.col("at") + 1).alias("position"), "raw_name", cleaned(F.col("raw_name")).alias("clean_name"))


def page_records(parsed: DataFrame) -> DataFrame:
    """One row per data record of parsed pages.

    Columns: page_id, row_no (0-based in the page), header (the page's cleaned
    names), cells (in the page's order) and the known export columns, null where
    the page lacks the column.  Empty cells and null tokens are null.
    """
    header = F.transform("header", cleaned)
    places = F.struct(*(F.array_position("header", c).cast("int").alias(c) for c in PAGE_COLUMNS))
    rows = (
        parsed.withColumn("header", header)
        .select("*", places.alias("_at"))
        .select(*(c for c in parsed.columns if c != "records"), "_at", F.posexplode("records").alias("row_no", "cells"))
    )
    # Position 0 means that the page lacks the column; no cell stands before the first.
    cells = {c: null_if_token(F.get("cells", F.col(f"_at.{c}") - 1)) for c in PAGE_COLUMNS}
    return rows.withColumns(cells).drop("_at")
