"""Names, types and constants shared by every job.

The export delivers property transactions as CSV with a fixed set of
upper-case columns.  Staging keeps each transaction's latest export row as a
JSON object, and the typed fact and the three dimensions are derived from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 export columns, in the order the export is requested.
SOURCE_COLUMNS: tuple[str, ...] = (
    "TRANSACTION_NUMBER",
    "INSTANCE_DATE",
    "GROUP_EN",
    "PROCEDURE_EN",
    "IS_OFFPLAN_EN",
    "IS_FREE_HOLD_EN",
    "USAGE_EN",
    "AREA_EN",
    "PROP_TYPE_EN",
    "PROP_SB_TYPE_EN",
    "TRANS_VALUE",
    "PROCEDURE_AREA",
    "ACTUAL_AREA",
    "ROOMS_EN",
    "PARKING",
    "NEAREST_METRO_EN",
    "NEAREST_MALL_EN",
    "NEAREST_LANDMARK_EN",
    "TOTAL_BUYER",
    "TOTAL_SELLER",
    "MASTER_PROJECT_EN",
    "PROJECT_EN",
)

# Optional column that some export pages carry in addition to the 22.
EXTRA_COLUMNS: tuple[str, ...] = ("REG_TYPE_EN",)

KEY = "TRANSACTION_NUMBER"
EVENT_TIME = "INSTANCE_DATE"

# Cell texts that mean "no value" in landed and raw export text.  A cell must
# equal one of these exactly (case and spaces included) to count as null.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "-1.#IND",
    "-1.#QNAN",
)

# Rows per export page; a shorter page is the last page of a request.
PAGE_SIZE = 1000

# Workflow state: key of the staging load's document and its cursor field.
LOAD_WORKFLOW_KEY = "deals_origin_to_stg_workflow"
CURSOR_FIELD = "last_loaded_ts"

# Layers (databases) of the warehouse.
LAYERS: tuple[str, ...] = ("stg", "dds", "cdm")

DECIMAL = T.DecimalType(28, 10)
SUM_DECIMAL = T.DecimalType(38, 10)

# Fact columns in table order: (fact column, payload key, kind).
# kind is one of "text", "timestamp", "decimal", "int"; lineage columns have
# no payload key.
FACT_FIELDS: tuple[tuple[str, str | None, str], ...] = (
    ("transaction_number", None, "key"),
    ("instance_date", "INSTANCE_DATE", "timestamp"),
    ("group_en", "GROUP_EN", "text"),
    ("procedure_en", "PROCEDURE_EN", "text"),
    ("usage_en", "USAGE_EN", "text"),
    ("prop_type_en", "PROP_TYPE_EN", "text"),
    ("prop_sb_type_en", "PROP_SB_TYPE_EN", "text"),
    ("rooms_en", "ROOMS_EN", "text"),
    ("parking", "PARKING", "text"),
    ("trans_value", "TRANS_VALUE", "decimal"),
    ("actual_area", "ACTUAL_AREA", "decimal"),
    ("procedure_area", "PROCEDURE_AREA", "decimal"),
    ("is_offplan_en", "IS_OFFPLAN_EN", "text"),
    ("is_free_hold_en", "IS_FREE_HOLD_EN", "text"),
    ("total_buyer", "TOTAL_BUYER", "int"),
    ("total_seller", "TOTAL_SELLER", "int"),
    ("project_en", "PROJECT_EN", "text"),
    ("master_project_en", "MASTER_PROJECT_EN", "text"),
    ("area_en", "AREA_EN", "text"),
    ("nearest_metro_en", "NEAREST_METRO_EN", "text"),
    ("nearest_mall_en", "NEAREST_MALL_EN", "text"),
    ("nearest_landmark_en", "NEAREST_LANDMARK_EN", "text"),
    ("source_loaded_at", None, "lineage"),
    ("ingestion_id", None, "lineage"),
)

FACT_COLUMNS: tuple[str, ...] = tuple(name for name, _, _ in FACT_FIELDS)

_KIND_TYPES = {
    "key": T.StringType(),
    "text": T.StringType(),
    "timestamp": T.TimestampNTZType(),
    "decimal": DECIMAL,
    "int": T.IntegerType(),
}

FACT_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            _KIND_TYPES.get(kind)
            or (T.TimestampNTZType() if name == "source_loaded_at" else T.StringType()),
        )
        for name, _, kind in FACT_FIELDS
    ]
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("transaction_number", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("source_loaded_at", T.TimestampNTZType()),
        T.StructField("ingestion_id", T.StringType()),
    ]
)

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("workflow_key", T.StringType()),
        T.StructField("workflow_settings", T.StringType()),
    ]
)

# Landed export rows: one row per fetched export row, all values as text.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("load_day", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS]
)

# Dimensions: (table, columns); the first column is the group key.
DIMENSIONS: dict[str, tuple[str, ...]] = {
    "dm_areas": ("area_en", "nearest_metro_en", "nearest_mall_en", "nearest_landmark_en"),
    "dm_projects": ("project_en", "master_project_en", "area_en"),
    "dm_property_types": ("prop_type_en", "prop_sb_type_en"),
}
