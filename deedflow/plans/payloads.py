"""Payloads of older loads in the form that today's loads write.

Older loads kept numbers and truth values as such in the payload and left out
columns that a page lacked.  Today's payloads hold text or null for every source
column, so an unchanged deal only compares as equal once its old payload is rewritten.
"""

from __future__ import annotations

import json
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.operators.merge import spread_for_cpu
from deedflow.plans.staging import STAGING, STAGING_COLUMNS, seed
from deedflow.schema import SOURCE_COLUMNS
from deedflow.warehouse import Warehouse, job_warehouse

# The functions of this module run inside Python workers; ship them with each
# task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Number(str):
    """A JSON number kept as the text it was written with."""


def plain_number(text: str) -> str:
    """A JSON number in plain decimal notation: exact, without exponent, trailing zeros or trailing point."""
    value = Decimal(text)
    if value == 0:
        return "0"
    plain = format(value, "f")
    return plain.rstrip("0").rstrip(".") if "." in plain else plain


def _nested(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_nested(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_nested, value)) + "]"
    return str(value) if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def _not_json(name: str):
    raise ValueError(f"not valid JSON: {name}")


def text_payload(payload: str) -> str:
    """``payload`` with numbers and truth values as text, and every source column present.

    Source columns come first, in their order.  Text, nulls, lists, objects and
    further keys stay.  The last value of a repeated key counts.
    """
    old = json.loads(payload, parse_int=_Number, parse_float=_Number, parse_constant=_not_json)
    if not isinstance(old, dict):
        raise ValueError("a staging payload must be a JSON object")
    new = dict.fromkeys(SOURCE_COLUMNS) | old
    for key, value in new.items():
        if isinstance(value, _Number):
            new[key] = plain_number(value)
        elif isinstance(value, bool):
            new[key] = "true" if value else "false"
    return _nested(new)


@F.pandas_udf(T.StringType())
def text_payloads(payloads: pd.Series) -> pd.Series:
    return payloads.map(text_payload)


def migrate_payloads(wh: Warehouse) -> DataFrame:
    """Rewrite all staging payloads and switch to them at once; returns staging.

    A payload that is not a JSON object fails the job and leaves staging as it was.
    Migrating again changes nothing.
    """
    staging = spread_for_cpu(wh.table("stg", STAGING).select(*STAGING_COLUMNS))
    return wh.commit("stg", STAGING, staging.withColumn("payload", text_payloads("payload")))


def payload_migration(spark: SparkSession, source: str) -> DataFrame:
    """The folder's staging table with all payloads in today's form."""
    wh = job_warehouse(spark, "payload-migration")
    seed(wh, source, {STAGING: "stg"})
    return migrate_payloads(wh)
