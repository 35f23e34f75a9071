"""Learned reports over the run history: a run-failure classifier and per-model forecasts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.functions.text import clean_lower
from modelwright.operators.pandas_models import apply_per_group
from modelwright.plans.run_reports import runs
from modelwright.session import state_folder
from modelwright.sources.tables import read_table

# Days ahead forecast by the per-model forecast, and the share of runs held out for scoring.
FORECAST_DAYS = 7
HOLDOUT_FRACTION = 0.2


def failure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run with label (1 = error), model language, materialization, tags, start hour."""
    r = runs(spark, data_dir).filter(F.col("status").isin("success", "error"))
    nodes = read_table(spark, data_dir, "model_nodes").select(
        "node_id",
        clean_lower(F.col("language")).alias("language"),
        F.coalesce(clean_lower(F.col("materialized")), F.lit("default")).alias("materialized"),
        F.array_distinct(F.transform("tags", lambda t: clean_lower(t))).alias("tags"),
    )
    joined = r.join(nodes, "node_id", "left")
    return joined.select(
        "run_id", "node_id",
        (F.col("status") == "error").cast("double").alias("label"),
        F.coalesce("language", F.lit("unknown")).alias("language"),
        F.coalesce("materialized", F.lit("unknown")).alias("materialized"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        F.hour("started_at").alias("start_hour"),
        (F.abs(F.xxhash64("run_id")) % 1000 < int(HOLDOUT_FRACTION * 1000)).alias("held_out"),
    )


def run_failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression predicting run failure; scores every run, marking held-out runs.

    Training uses the runs not held out (a stable hash of run_id picks the held-out fifth), so
    the scores of held-out runs measure accuracy on unseen runs.
    """
    data = failure_features(spark, data_dir)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["language", "materialized"], outputCols=["language_ix", "materialized_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["language_ix", "materialized_ix", "start_hour"],
                      outputCols=["language_vec", "materialized_vec", "hour_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="tags", outputCol="tags_vec", binary=True, vocabSize=2**31 - 1),
        VectorAssembler(inputCols=["language_vec", "materialized_vec", "hour_vec", "tags_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    fitted = pipeline.fit(data.filter(~F.col("held_out")))
    # The trained pipeline is kept in the shared state folder and scoring uses the stored copy,
    # which also leaves the training summary (and the session it holds) out of scoring tasks.
    path = state_folder(spark, "failure-classifier")
    fitted.write().save(path)
    scored = PipelineModel.load(path).transform(data)
    return scored.select(
        "run_id", "node_id", F.col("label").cast("int").alias("failed"),
        vector_to_array("probability")[1].alias("p_fail"),
        F.col("prediction").cast("int").alias("predicted"), "held_out",
    )


def daily_rows_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per model and day by successful runs (pre-aggregated before the forecast);
    ``day_number`` counts days since 1970-01-01."""
    r = runs(spark, data_dir).filter((F.col("status") == "success") & F.col("rows_written").isNotNull())
    daily = r.groupBy("node_id", F.to_date("started_at").alias("day")).agg(
        F.sum("rows_written").cast("double").alias("rows_written")
    )
    return daily.withColumn("day_number", F.unix_date("day"))


def _forecast(pdf: pd.DataFrame) -> pd.DataFrame:
    """User pandas code: fit a linear trend to a model's daily totals and extend it over the week after ``last_day``."""
    x = pdf["day_number"].to_numpy(dtype=float)
    y = pdf["rows_written"].to_numpy(dtype=float)
    origin = x.min()
    if len(x) >= 2 and np.ptp(x) > 0:
        slope, intercept = np.polyfit(x - origin, y, 1)
    else:
        slope, intercept = 0.0, float(y.mean())
    ahead = float(pdf["last_day"].iloc[0]) + np.arange(1, FORECAST_DAYS + 1)
    return pd.DataFrame({
        "node_id": np.repeat(pdf["node_id"].iloc[0], FORECAST_DAYS),
        "day_number": ahead.astype("int64"),
        "forecast_rows": np.maximum(intercept + slope * (ahead - origin), 0.0),
        "history_days": np.repeat(len(x), FORECAST_DAYS).astype("int64"),
    })


def pandas_group_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the next week's daily rows written, forecast by pandas code over all of the
    model's history at once. The week follows the latest day of any model, so that models without
    recent runs get a forecast of the same days. The history is first reduced to one row per model and day, so a
    group holds at most one row per calendar day however many runs the model has."""
    daily = daily_rows_written(spark, data_dir).select("node_id", "day_number", "rows_written")
    last_day = daily.agg(F.max("day_number")).first()[0]
    forecast = apply_per_group(
        daily.withColumn("last_day", F.lit(last_day).cast("int")), ["node_id"], _forecast, "node_id long, day_number int, forecast_rows double, history_days long"
    )
    return forecast.select(
        "node_id", F.date_from_unix_date("day_number").alias("day"), "forecast_rows", "history_days"
    )
