"""Project documents and migrated payloads, compared with Python's own JSON."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from deedflow.operators.typing import typed_fact
from deedflow.plans import documents, payloads
from deedflow.schema import FACT_COLUMNS, FACT_SCHEMA, SOURCE_COLUMNS, STAGING_SCHEMA
from deedflow.plans.staging import STAGING
from deedflow.warehouse import job_warehouse

from tests.helpers import assert_same_rows, rows_of_spark


def as_json(value):
    if isinstance(value, dt.datetime):
        return json.dumps(value.strftime("%Y-%m-%d %H:%M:%S"))
    if isinstance(value, Decimal):
        text = format(value, "f")
        return (text.rstrip("0").rstrip(".") if "." in text else text) or "0"
    return json.dumps(value, ensure_ascii=False)


def expected_documents(deals):
    projects = {}
    for deal in deals:
        if deal["project_en"] is not None:
            projects.setdefault(deal["project_en"], []).append(deal)
    out = []
    for name, own in projects.items():
        own.sort(key=lambda d: (d["instance_date"], d["transaction_number"]))
        texts = ["{" + ", ".join(f'"{k}": {as_json(d[k])}' for k in sorted(d) if k != "project_en") + "}" for d in own]
        out.append((name, len(own), '{"deals": [' + ", ".join(texts) + f'], "project_en": {as_json(name)}}}'))
    return out


def test_documents_hold_every_deal_of_a_project(spark, sf001):
    found = documents.project_documents(spark, sf001)
    deals = pq.read_table(os.path.join(sf001, "fct_deals.parquet")).to_pylist()
    assert_same_rows(rows_of_spark(found, ["project_en", "deals", "document"]), expected_documents(deals))


def test_documents_escape_only_what_json_demands(spark):
    # Texts made up for the test.
    odd = 'Tower "A"\\B\n\t\b\f\x01\x1f / é 楼 \x7f'
    when = dt.datetime(2025, 1, 2, 3, 4, 5, 999999)
    deals = []
    for number, value in (("b", "0"), ("a", "1250000.5000000000"), ("c", "0.0000000001"), ("d", "-100")):
        deal = dict.fromkeys(FACT_COLUMNS) | {"transaction_number": number, "instance_date": when, "project_en": odd}
        deals.append(deal | {"trans_value": Decimal(value), "area_en": odd, "total_buyer": 10})
    fact = spark.createDataFrame([tuple(d[c] for c in FACT_COLUMNS) for d in deals], FACT_SCHEMA)
    found = documents.documents_of(fact).collect()
    assert [tuple(row) for row in found] == expected_documents(deals)


@pytest.mark.parametrize(
    "old, new",
    [("1250000.0", "1250000"), ("2.50", "2.5"), ("0.0", "0"), ("-0", "0"), ("1.5e3", "1500"), ("100", "100"), ("1E-7", "0.0000001"),
     ("12345678901234567890123456789012345.10", "12345678901234567890123456789012345.1"),
     ("true", "true"), ("false", "false"), ('"2.0"', "2.0"), ("null", None), ("[1.50, true]", [1.5, True]), ('{"a": 1.0}', {"a": 1.0})],
)
def test_each_value_takes_its_text_form(old, new):
    payload = payloads.text_payload(f'{{"PARKING": "first", "PARKING": {old}, "REG_TYPE_EN": "é"}}')
    assert json.loads(payload) == dict.fromkeys(SOURCE_COLUMNS) | {"PARKING": new, "REG_TYPE_EN": "é"}
    assert payloads.text_payload(payload) == payload


def test_migration_keeps_the_fact_but_for_numbers_in_text_columns(spark, sf001):
    values = [c for c in FACT_COLUMNS if c != "parking"]
    migrated = payloads.payload_migration(spark, sf001)
    before = spark.read.parquet(f"{sf001}/raw_deals.parquet")
    assert_same_rows(rows_of_spark(typed_fact(migrated), values), rows_of_spark(typed_fact(before), values))
    kept = ["id", "transaction_number", "source_loaded_at", "ingestion_id"]
    assert_same_rows(rows_of_spark(migrated, kept), rows_of_spark(before, kept))


def test_a_payload_that_is_no_object_leaves_staging_alone(spark):
    wh = job_warehouse(spark, "migration")
    when = dt.datetime(2025, 1, 1)
    wh.commit("stg", STAGING, spark.createDataFrame([(1, "a", '{"PARKING": 2.0}', when, "x"), (2, "b", "[1]", when, "x")], STAGING_SCHEMA))
    with pytest.raises(Exception, match="must be a JSON object"):
        payloads.migrate_payloads(wh)
    assert sorted(r["payload"] for r in wh.table("stg", STAGING).collect()) == ["[1]", '{"PARKING": 2.0}']
