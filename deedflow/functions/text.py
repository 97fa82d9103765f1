"""Column expressions over export text: null tokens, event times, numbers.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.schema import NULL_TOKENS, SOURCE_COLUMNS

# YYYY-MM-DD, optionally a space or T and HH:MM:SS, optionally an offset.
# \z is the very end; $ would also accept a line break before it.
_EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:[+-]\d{2}:\d{2})?)?\z"

# Decimal text: optional sign, digits, optional point and digits, optional
# exponent, surrounding spaces allowed.
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"
# Integer text, optionally followed by a point and only zeros ("2.0").
INTEGER_TEXT_PATTERN = r"^\s*[+-]?\d+(\.0+)?\s*$"


def null_if_token(c: Column) -> Column:
    """Null when the cell equals a null token exactly, else the cell as is."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def with_null_tokens_mapped(df: DataFrame, columns=SOURCE_COLUMNS) -> DataFrame:
    """Replace null tokens by nulls in the given text columns."""
    return df.withColumns({c: null_if_token(F.col(c)) for c in columns if c in df.columns})


def event_clock(text: Column) -> Column:
    """The wall-clock time named by an export event time, or null.

    Accepted forms are a bare date (midnight), a date and time separated by a
    space or ``T``, and the latter followed by a ``+HH:MM``/``-HH:MM`` offset,
    which is dropped.  Impossible calendar dates and clock times give null.
    The result is a ``timestamp_ntz`` and does not depend on the session zone.
    """
    # The first 19 characters are the day and the time without an offset.
    return F.when(text.rlike(_EVENT_TIME_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def is_readable_event_time(text: Column) -> Column:
    """True when the text names a real calendar time in an accepted form."""
    return F.coalesce(event_clock(text).isNotNull(), F.lit(False))


def _strict(value: Column, text: Column, complaint: str, data_type: str) -> Column:
    """``value``, read only once per row; where it is null although ``text`` isn't, the job fails."""
    failure = F.raise_error(F.concat(F.lit(f"{complaint}: "), text)).cast(data_type)
    return F.coalesce(value, F.when(text.isNotNull(), failure))


def strict_event_clock(text: Column, label: str) -> Column:
    """As :func:`event_clock`, but a non-null unreadable text fails the job."""
    return _strict(event_clock(text), text, f"unreadable {label}", "timestamp_ntz")


def strict_decimal(text: Column, label: str, data_type: str = "decimal(28,10)") -> Column:
    """Exact decimal of a text; a non-numeric text fails the job.

    The check is explicit, so the job fails whether or not the session runs
    in ANSI mode.
    """
    return _strict(text.try_cast(data_type), text, f"not a number in {label}", data_type)


def strict_int(text: Column, label: str) -> Column:
    """Integer of a text that may carry a zero fraction ("2.0"); "2.5" fails."""
    whole = F.regexp_replace(text, r"^(\s*[+-]?\d+)\.0+(\s*)$", "$1$2")
    return _strict(F.coalesce(text.try_cast("int"), whole.try_cast("int")), text, f"not an integer in {label}", "int")


def utc_wall_clock(ts: Column) -> Column:
    """A zoned instant as its UTC wall clock (``timestamp_ntz``).

    Computed from epoch microseconds, so the session time zone plays no part.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def request_day_text(day: Column) -> Column:
    """A day as the export's request parameters spell it: ``MM/dd/yyyy``."""
    return F.date_format(day, "MM/dd/yyyy")


def iso_instant_text(ts: Column) -> Column:
    """A UTC wall clock in ISO form with offset: ``yyyy-MM-ddTHH:mm:ss+00:00``.

    Microseconds are written only when they are not zero.
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.concat(whole, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")), F.lit("+00:00"))


def json_datetime_text(ts: Column) -> Column:
    """A datetime as workflow state documents store it: ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def page_uuid(*parts: Column) -> Column:
    """A deterministic UUID-shaped id from the given parts.

    Rows of one page share it and other pages get another one, and a retried
    task produces the same value, unlike ``uuid()``.
    """
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.regexp_replace(
        digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"
    )
