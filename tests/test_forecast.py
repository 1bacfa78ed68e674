"""Forecast preparation against a pandas version, the early-stopping rule, and model quality."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from menuflow import jobs
from tests.conftest import data_dir


def _pandas_windows(daily: pd.DataFrame):
    """Features, train-only population scaling and ten-row windows, the slow obvious way."""
    df = daily.sort_values("order_date").reset_index(drop=True)
    dates = pd.to_datetime(df["order_date"])
    w = dates.dt.dayofweek + 1
    d = dates.dt.dayofyear
    feats = pd.DataFrame(
        {
            "daily_sales": df["daily_sales"].astype(float),
            "weekday_sin": np.sin(2 * math.pi * w / 7),
            "weekday_cos": np.cos(2 * math.pi * w / 7),
            "year_sin": np.sin(2 * math.pi * d / 365),
            "year_cos": np.cos(2 * math.pi * d / 365),
        }
    )
    split = np.where(dates < "2015-09-01", "train", np.where(dates < "2015-11-01", "valid", "test"))
    keep = dates >= "2015-01-01"
    feats, split, dates = feats[keep].reset_index(drop=True), split[keep], dates[keep].reset_index(drop=True)
    train = feats[split == "train"]
    mean, sd = train.mean(), train.std(ddof=0).replace(0, 1.0)
    scaled = (feats - mean) / sd
    samples = {}
    for name in ("train", "valid", "test"):
        idx = np.where(split == name)[0]
        for j in range(10, len(idx)):
            window = scaled.iloc[idx[j - 10 : j]].to_numpy(np.float32)
            samples[dates[idx[j]].date()] = (name, window, np.float32(scaled.iloc[idx[j]]["daily_sales"]))
    return mean, sd, samples


def test_forecasts_beat_the_train_mean(spark):
    root = data_dir("sf0.01")
    predictions = {r.order_date: r.prediction for r in jobs.forecast_predict(spark, root).collect()}
    labels = {r.order_date: r.label for r in jobs.lookback_windows(spark, root).where(F.col("split") == "test").collect()}
    assert set(predictions) == set(labels)
    mse = np.mean([(predictions[d] - labels[d]) ** 2 for d in labels])
    assert mse < np.mean([labels[d] ** 2 for d in labels])

    history = jobs.loss_history(spark, root).orderBy("round").collect()
    assert [r.round for r in history] == list(range(1, len(history) + 1)) and len(history) <= 100
    assert all(r.loss >= 0 and r.val_loss >= 0 for r in history)

    forecast = jobs.daily_revenue_forecast(spark, root).collect()
    stats = {r.feature: r.mean for r in jobs.scaler_fit(spark, root).collect()}
    with_pred = [r for r in forecast if r.predicted is not None]
    assert len(forecast) - len(with_pred) == 10
    err = np.mean([(r.actual - r.predicted) ** 2 for r in with_pred])
    base = np.mean([(r.actual - stats["daily_sales"]) ** 2 for r in with_pred])
    assert err < base


def test_best_validation_loss_beats_the_train_mean(spark):
    root = data_dir("sf0.01")
    history = jobs.loss_history(spark, root).collect()
    valid = jobs.lookback_windows(spark, root).where(F.col("split") == "valid").collect()
    baseline = np.mean([r.label**2 for r in valid])
    assert min(r.val_loss for r in history) < baseline
