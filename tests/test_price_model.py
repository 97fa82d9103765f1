"""Price model: recovers a known pricing rule and meets the holdout bar."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from deedflow.plans import price_model
from deedflow.sources.tables import read_table


def test_recovers_known_rule(spark):
    rng = np.random.default_rng(3)
    areas = {f"Area {i}": 0.1 * i for i in range(12)}
    types = {"Unit": 0.0, "Villa": 0.4, "Land": -0.7}
    rows = []
    # Made-up sales priced exactly by log(price) = 8 + log(size) + area + type.
    for i in range(3000):
        area = f"Area {rng.integers(12)}"
        ptype = list(types)[rng.integers(3)]
        size = float(rng.uniform(30, 500))
        price = math.exp(8 + math.log(size) + areas[area] + types[ptype])
        rows.append((f"T{i}", "Sales", price, size, area, ptype, None, None, None, None))
    schema = (
        "transaction_number string, group_en string, trans_value double, actual_area double, area_en string, "
        "prop_type_en string, prop_sb_type_en string, rooms_en string, is_offplan_en string, usage_en string"
    )
    train = spark.createDataFrame(rows, schema)
    model = price_model.fit_price_model(train)
    scored = price_model.predict(model, train).select(
        (F.abs(F.col("predicted") - F.col("trans_value")) / F.col("trans_value")).alias("err")
    )
    assert scored.agg(F.max("err")).first()[0] < 0.02

    unseen = spark.createDataFrame([("N1", "Sales", None, 100.0, "New Area", "Unit", None, "2 B/R", None, None)], schema)
    predicted = price_model.predict(model, unseen).first()["predicted"]
    assert predicted > 0


def test_holdout_quality(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    usable = price_model.usable_sales(read_table(spark, source, "fct_deals"))
    training_rows = usable.where(~price_model.is_holdout(F.col("transaction_number"))).count()
    result = price_model.price_model(spark, source)
    holdout = usable.where(price_model.is_holdout(F.col("transaction_number"))).count()
    assert result.count() == holdout
    errors = result.select((F.abs(F.col("predicted") - F.col("actual")) / F.col("actual")).alias("e"))
    assert result.where(F.col("predicted") <= 0).count() == 0
    if training_rows >= 10_000:
        assert errors.agg(F.median("e")).first()[0] <= 0.25


def test_scoring_latest_landed_sales(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    result = price_model.price_model_score(spark, source)
    assert result.select("transaction_number").distinct().count() == result.count()
    errors = result.select((F.abs(F.col("predicted") - F.col("actual")) / F.col("actual")).alias("e"))
    assert errors.agg(F.median("e")).first()[0] <= 0.25
