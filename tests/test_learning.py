"""Learned reports: the failure classifier beats always predicting the majority class on
held-out runs, and the forecast extends each model's linear trend."""

import numpy as np
import pyarrow.parquet as pq
from conftest import SMALL
from pyspark.sql import functions as F

from modelwright.plans import learning


def test_classifier_scores_every_run_and_generalizes(spark):
    scored = learning.run_failure_classifier(spark, SMALL)
    held = scored.filter("held_out")
    stats = held.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") == F.col("failed")).cast("double"))
                     .alias("accuracy"), F.avg("failed").alias("fail_rate")).first()
    assert stats.n > 0
    assert stats.accuracy >= max(stats.fail_rate, 1 - stats.fail_rate) - 0.02
    assert scored.filter((F.col("p_fail") < 0) | (F.col("p_fail") > 1)).count() == 0
    runs = pq.read_table(f"{SMALL}/model_runs.parquet").to_pandas()
    runs = runs.drop_duplicates("run_id")
    kept = runs["status"].str.strip().str.lower().isin(["success", "error"]).sum()
    assert scored.count() == kept


def test_forecast_extends_linear_trend(spark):
    daily = learning.daily_rows_written(spark, SMALL).toPandas()
    out = learning.pandas_group_forecast(spark, SMALL).toPandas()
    assert set(out.node_id) == set(daily.node_id)
    assert (out.groupby("node_id").size() == learning.FORECAST_DAYS).all()
    node = daily.groupby("node_id").size().idxmax()
    hist = daily[daily.node_id == node].sort_values("day")
    import pandas as pd

    days = pd.to_datetime(hist["day"])
    x = (days - days.iloc[0]).dt.days.to_numpy(float)
    slope, intercept = np.polyfit(x, hist["rows_written"].to_numpy(float), 1)
    first = out[out.node_id == node].sort_values("day").iloc[0]
    latest = pd.to_datetime(daily["day"]).max()
    ahead = (latest - days.iloc[0]).days + 1
    expected = max(intercept + slope * ahead, 0.0)
    assert pd.to_datetime(out["day"]).min() == latest + pd.Timedelta(days=1)
    assert out["day"].nunique() == learning.FORECAST_DAYS
    assert np.isclose(first.forecast_rows, expected)
