"""Price model: predict a sale's price from location, size and type.

An MLlib pipeline fits a linear model of ``log(price)`` on ``log(size)`` and
one-hot encoded location and type attributes; a prediction is the
exponential of the fitted value, so it is always positive.  Nulls and
categories unseen in training map to their own "keep" slot and still get a
prediction.  Training is one distributed pass (the normal equations are
aggregated across the cluster), and scoring is a narrow map over the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.text import with_null_tokens_mapped
from deedflow.operators.latest import last_per_key
from deedflow.operators.merge import bounded_broadcast
from deedflow.operators.validate import run_status
from deedflow.plans.staging import MAX_BROADCAST_RUNS
from deedflow.sources.tables import landed_rows, read_table
from deedflow.warehouse import materialise, new_job_root

CATEGORICAL = ("area_en", "prop_type_en", "prop_sb_type_en", "rooms_en", "is_offplan_en", "usage_en")
MISSING = "(missing)"
SALES = "Sales"


def usable_sales(fact: DataFrame) -> DataFrame:
    """Sales with a positive price and size and a known area and type."""
    return fact.where(
        (F.col("group_en") == SALES)
        & (F.col("trans_value") > 0)
        & (F.col("actual_area") > 0)
        & F.col("area_en").isNotNull()
        & F.col("prop_type_en").isNotNull()
    )


def model_features(df: DataFrame) -> DataFrame:
    """Feature inputs: categories with nulls as a category, and log size."""
    return df.select(
        "*",
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(f"_{c}") for c in CATEGORICAL],
        F.log(F.col("actual_area").cast("double")).alias("_log_area"),
    )


def price_pipeline(reg_param: float = 0.001) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=f"_{c}", outputCol=f"_{c}_ix", handleInvalid="keep") for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_ix" for c in CATEGORICAL],
        outputCols=[f"_{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=["_log_area", *[f"_{c}_oh" for c in CATEGORICAL]], outputCol="_features"
    )
    regression = LinearRegression(
        featuresCol="_features", labelCol="_log_price", predictionCol="_log_predicted", regParam=reg_param
    )
    return Pipeline(stages=[*indexers, encoder, assembler, regression])


def fit_price_model(train: DataFrame) -> PipelineModel:
    """Fit the pipeline on usable sales (needs ``trans_value``)."""
    labelled = model_features(train).withColumn("_log_price", F.log(F.col("trans_value").cast("double")))
    return price_pipeline().fit(labelled)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted``, a positive price, to rows with the feature columns."""
    scored = model.transform(model_features(rows))
    return scored.withColumn("predicted", F.exp(F.col("_log_predicted")))


def is_holdout(key: F.Column) -> F.Column:
    """Hold out transactions whose number ends in the digit 0."""
    return key.endswith("0")


# ---------------------------------------------------------------- jobs


def price_model(spark: SparkSession, source: str) -> DataFrame:
    """Train on usable sales, save the model, and predict the held-out sales."""
    usable = usable_sales(read_table(spark, source, "fct_deals"))
    holdout = is_holdout(F.col("transaction_number"))
    model = fit_price_model(usable.where(~holdout))
    model.write().save(f"{new_job_root(spark, 'price-model')}/model")
    return predict(model, usable.where(holdout)).select(
        "transaction_number",
        F.col("trans_value").cast("double").alias("actual"),
        "predicted",
    )


def latest_landed_sales(spark: SparkSession, source: str) -> DataFrame:
    """Latest landed version of each key over valid runs, as model inputs."""
    raw = landed_rows(spark, source)
    runs = read_table(spark, source, "load_runs").select("run_id", "started_at")
    valid = materialise(
        run_status(raw).where(~F.col("rejected")).join(runs, on="run_id").select("run_id", "started_at"),
        "valid-runs",
    )
    landed = with_null_tokens_mapped(raw).join(bounded_broadcast(valid, MAX_BROADCAST_RUNS), on="run_id")
    latest = last_per_key(landed, "TRANSACTION_NUMBER", ["started_at", "run_id", "page_no", "row_no"])
    value = F.col("TRANS_VALUE").try_cast("decimal(28,10)")
    size = F.col("ACTUAL_AREA").try_cast("decimal(28,10)")
    return latest.select(
        F.col("TRANSACTION_NUMBER").alias("transaction_number"),
        F.col("GROUP_EN").alias("group_en"),
        value.alias("trans_value"),
        size.alias("actual_area"),
        *[F.col(c.upper()).alias(c) for c in CATEGORICAL],
    )


def price_model_score(spark: SparkSession, source: str) -> DataFrame:
    """Score the latest landed sales with a model trained on the whole fact."""
    model = fit_price_model(usable_sales(read_table(spark, source, "fct_deals")))
    model.write().save(f"{new_job_root(spark, 'price-model-score')}/model")
    scored = predict(model, usable_sales(latest_landed_sales(spark, source)))
    return scored.select(
        "transaction_number", F.col("trans_value").cast("double").alias("actual"), "predicted"
    )
