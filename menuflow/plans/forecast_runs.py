"""The scheduled forecast: refit at the start of each month, predict its days and keep the predictions.

A run on the first day of a month fits a ridge regression on the days before it, with Spark
ML, and predicts each day of the month from the ten sales days before that day and from its
weekday. Its predictions replace those of an earlier run for the same month, so the stored
table has one prediction per day however often a run is repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menuflow.functions.calendar import iso_weekday
from menuflow.plans.forecast import LOOKBACK, RIDGE, WEEK_DAYS

FIRST_RUN = dt.date(2015, 9, 1)
MIN_HISTORY = 30  # sales days that a run needs before it predicts anything
FORECAST_SCHEMA = "order_date date, actual double, predicted double, run_date date"


def forecast_samples(daily: DataFrame) -> DataFrame:
    """(order_date, actual, features) per sales day; features are null for the first ten days."""
    actual = F.col("daily_sales").cast("double")
    earlier = F.collect_list(actual).over(Window.orderBy("order_date").rowsBetween(-LOOKBACK, -1))
    weekday = F.array(*[(iso_weekday("order_date") == d).cast("double") for d in range(1, WEEK_DAYS)])
    features = F.when(F.size(earlier) == LOOKBACK, F.concat(earlier, weekday))
    return daily.select("order_date", actual.alias("actual"), features.alias("features"))


def forecast_month(samples: DataFrame, run_date: dt.date) -> DataFrame:
    """Predictions for every sales day of the month that starts on ``run_date``, from a fit on the days before it."""
    month = samples.where(F.trunc("order_date", "month") == F.lit(run_date))
    past = samples.where(F.col("order_date") < F.lit(run_date))
    if past.count() < MIN_HISTORY:
        return month.select("order_date", "actual", F.lit(None).cast("double").alias("predicted"), F.lit(run_date).alias("run_date"))
    known = past.where(F.col("features").isNotNull()).withColumn("features", array_to_vector("features"))
    model = LinearRegression(labelCol="actual", predictionCol="predicted", regParam=RIDGE, solver="normal").fit(known)
    predicted = model.transform(month.withColumn("features", array_to_vector("features")))
    return predicted.select("order_date", "actual", "predicted", F.lit(run_date).alias("run_date"))


def run_forecasts(spark: SparkSession, daily: DataFrame, path: str, first_run: dt.date = FIRST_RUN) -> DataFrame:
    """Make the run of every month from ``first_run`` to the last sales day, and read the table at ``path``.

    The daily series has one row per calendar day, and there is one small fit per month.
    """
    samples = forecast_samples(daily).checkpoint()
    last = samples.agg(F.max("order_date")).first()[0]
    spark.createDataFrame([], FORECAST_SCHEMA).write.mode("ignore").partitionBy("run_date").parquet(path)
    run_date = first_run
    while last is not None and run_date <= last:
        predictions = forecast_month(samples, run_date)
        predictions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
        run_date = (run_date + dt.timedelta(days=31)).replace(day=1)
    stored = spark.read.schema(FORECAST_SCHEMA).parquet(path)
    return stored.select("run_date", "order_date", "actual", "predicted")
