"""Web archives: write captured pages as WARC records, read them back, assemble captures.

A capture is a transaction of three records: the request, the response (or a
revisit, which points to an earlier response with the same payload) and the
metadata.  The last two and the request name each other by WARC-Concurrent-To,
which is what assembly joins them by.

Archives are written and read by Spark's text source, so any storage that Spark
reaches will do.  It separates rows by an empty line, which is how a WARC record
ends; as payloads may hold empty lines themselves, the reader goes by each
record's Content-Length and keeps no more than one record in memory.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.storage import stored
from deedflow.warehouse import new_job_root

_BREAK = "\r\n"
_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, http_length bigint, body string"
)


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base 32, as WARC digests are written.

    Names the digest many times: pass a column, not the hash of a text.
    """
    letters = []
    for k in range(8):  # five hexadecimal digits are four of base 32
        part = F.conv(F.substring(digest, 5 * k + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            at = F.shiftright(part, shift).bitwiseAND(F.lit(31)) + 1
            letters.append(F.substring(F.lit(_BASE32), at, F.lit(1)))
    return F.concat(*letters)


def _record_id(*parts: Column) -> Column:
    """A record's identifier: the same each time for the same parts."""
    digest = F.md5(F.concat_ws("|", *(F.coalesce(p.cast("string"), F.lit("-")) for p in parts)))
    groups = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def _record(kind: Column | str, headers: dict[str, Column | str], content_type: str, block: Column) -> Column:
    """Text of a record without the empty line that ends it; null headers are left out."""
    named = {
        "WARC-Type": kind,
        **headers,
        "Content-Type": content_type,
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v) for name, v in named.items()]
    return F.concat(F.concat_ws(_BREAK, F.lit("WARC/1.1"), *lines), F.lit(_END), block)


def warc_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """One row ``value`` for each WARC record of ``pages(page_id, url, html)``.

    Each row is a capture of its own, also if its page_id is null or occurs in
    other rows.  Of rows with equal payloads of at least ``min_revisit_bytes``
    bytes, one with the largest page_id is written in full and the others
    revisit it.
    """
    text = F.coalesce("html", F.lit(""))
    read = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", text.alias("html"))
    numbered = stored(
        read.select("*", F.sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("size")),
        "numbered-pages",
    )
    narrow = numbered.select("row", "page_id", "digest", "size")
    latest = narrow.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max(F.struct("page_id", "row")).alias("latest"))
    # Narrow rows meet their group here, so that a payload shared by many pages isn't gathered in one task.
    older = narrow.join(latest, "digest").where("row != latest.row").select("row", "latest")
    rows = numbered.join(older, "row", "left")

    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    # Row numbers start anew in each call, whose archives may be read together with others.
    call = F.lit(uuid.uuid4().hex)
    own, full = _record_id(call, F.col("row")), _record_id(call, F.col("latest.row"))
    revisits = F.col("latest").isNotNull()
    shared = {"WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": uri}
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(_END),
    )
    request = _record(
        "request",
        shared | {"WARC-Record-ID": _record_id(F.lit("request"), own), "WARC-Concurrent-To": own},
        "application/http;msgtype=request",
        F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{_END}")),
    )
    response = _record(
        F.when(revisits, "revisit").otherwise("response"),
        shared
        | {
            "WARC-Record-ID": own,
            "WARC-Refers-To": F.when(revisits, full),
            "WARC-Profile": F.when(revisits, _PROFILE),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("digest"))),
        },
        "application/http;msgtype=response",
        F.when(revisits, head).otherwise(F.concat(head, F.col("html"))),
    )
    fields = {"page-id": F.col("page_id"), "refers-to-page-id": F.col("latest.page_id")}
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_BREAK)) for name, value in fields.items()]
    metadata = _record(
        "metadata",
        shared | {"WARC-Record-ID": _record_id(F.lit("metadata"), own), "WARC-Concurrent-To": own},
        "application/warc-fields",
        F.concat_ws("", *lines),
    )
    return rows.select(F.explode(F.array(request, response, metadata)).alias("value"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write record texts as gzip-compressed archives."""
    records.write.option("lineSep", _END).option("compression", "gzip").text(path)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces between empty lines, in the order of the file."""
    end = _END.encode()
    schema = pa.schema(
        [(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in (c.split() for c in _RECORD.split(", "))]
    )

    def pieces() -> Iterator[bytes | None]:
        for batch in batches:
            yield from (x.as_buffer().to_pybytes() for x in batch.column(0).cast(pa.binary()))

    rows, size = [], 0
    source = pieces()
    rest = b""
    while True:
        # Line breaks before a record are left over from the end of the file before it.
        head = rest.lstrip(b"\r\n")
        while end not in head:
            piece = next(source, None)
            if piece is None:
                break
            head = (head + piece + end).lstrip(b"\r\n")
        if end not in head:
            break
        head, rest = head.split(end, 1)
        lines = [line.split(": ", 1) for line in head.decode().split(_BREAK)[1:]]
        headers = {line[0].lower(): line[1] for line in lines if len(line) == 2}
        length = int(headers["content-length"])
        parts, there = [rest], len(rest)
        while there < length + len(end):
            piece = next(source, None)
            if piece is None:
                raise ValueError(f"archive ends inside record {headers.get('warc-record-id')}")
            parts += [piece, end]
            there += len(piece) + len(end)
        rest = b"".join(parts)
        block, rest = rest[:length].decode(), rest[length + len(end) :]
        http_length = None
        if headers["warc-type"] in ("response", "revisit"):
            http, block = block.split(_END, 1)
            sizes = [x.split(":", 1)[1] for x in http.split(_BREAK) if x.lower().startswith("content-length:")]
            http_length = int(sizes[0]) if sizes else None
        names = ("warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest")
        rows.append([*(headers.get(name) for name in names), http_length, block])
        size += length
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives, one row each; ``body`` is a response's payload or the record's block."""
    pieces = spark.read.schema("value string").option("lineSep", _END).text(path)
    return pieces.mapInArrow(_parsed, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture, with its ``request``, ``response`` and ``metadata`` records as structs.

    A record that has no partner leaves their structs null.
    """
    whole = F.struct(*(c for c in records.columns))
    kind = F.col("record_type")
    return (
        records.select(F.coalesce("concurrent_to", "record_id").alias("capture_id"), kind, whole.alias("r"))
        .groupBy("capture_id")
        .agg(
            F.max(F.when(kind == "request", F.col("r"))).alias("request"),
            F.max(F.when(kind.isin("response", "revisit"), F.col("r"))).alias("response"),
            F.max(F.when(kind == "metadata", F.col("r"))).alias("metadata"),
        )
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages, read the archives back, and describe each page's capture.

    A null html is an empty payload.  Each row is one capture, equal rows
    included.  An empty table gives an empty result.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    path = f"{new_job_root(spark, 'warc')}/archives"
    write_warc(warc_records(pages), path)
    found = read_warc(spark, path)
    full = F.col("record_type") == "response"
    # Sizes and digests of full payloads are those of the text that was read, not of the headers.
    narrow = found.select(
        "record_type", "record_id", "concurrent_to",
        F.when(full, F.octet_length("body")).otherwise(F.col("http_length")).cast("bigint").alias("payload_bytes"),
        F.when(full, F.sha1(F.col("body").cast("binary"))).alias("sha1"),
        "payload_digest",
        F.when(F.col("record_type") == "metadata", F.col("body")).alias("fields"),
    )

    def number(name: str) -> Column:
        return F.nullif(F.regexp_extract("metadata.fields", rf"(?m)^{name}: (-?\d+)", 1), F.lit("")).cast("bigint")

    digest = F.coalesce(base32(F.col("sha1")), F.substring_index("payload_digest", ":", -1))
    narrow = stored(narrow, "warc-records").withColumn("payload_digest", digest).drop("sha1")
    return captures(narrow).select(
        number("page-id").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        number("refers-to-page-id").alias("refers_to"),
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
