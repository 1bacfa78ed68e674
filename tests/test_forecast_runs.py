"""The monthly forecast runs: quality, no look ahead, and repeated runs."""

from __future__ import annotations

import datetime as dt

import numpy as np

from menuflow import jobs
from menuflow.plans.forecast_runs import run_forecasts
from tests.conftest import data_dir


def test_runs_beat_the_mean_before_them(spark):
    root = data_dir("sf0.01")
    daily = {r.order_date: float(r.daily_sales) for r in jobs.daily_sales(spark, root).collect()}
    rows = jobs.monthly_forecast_run(spark, root).collect()
    assert sorted(r.order_date for r in rows) == sorted(d for d in daily if d >= dt.date(2015, 9, 1))
    assert all(r.run_date == r.order_date.replace(day=1) and r.actual == daily[r.order_date] for r in rows)
    before = {run: np.mean([v for d, v in daily.items() if d < run]) for run in {r.run_date for r in rows}}
    assert np.mean([(r.actual - r.predicted) ** 2 for r in rows]) < np.mean([(r.actual - before[r.run_date]) ** 2 for r in rows])


def _predictions(spark, sales: list, path, first_run: dt.date) -> dict:
    daily = spark.createDataFrame(sales, "order_date date, daily_sales double")
    rows = run_forecasts(spark, daily, str(path), first_run).collect()
    assert len(rows) == len({r.order_date for r in rows})
    return {r.order_date: r.predicted for r in rows}


def test_a_day_changes_later_predictions_only(spark, tmp_path):
    """A made-up series of 100 days without Mondays; the second set of runs replaces the first."""
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(100)]
    sales = [(d, 100.0 + 10 * d.isoweekday() + i % 7) for i, d in enumerate(days) if d.isoweekday() != 1]
    first = _predictions(spark, sales, tmp_path, dt.date(2020, 1, 1))
    changed = dt.date(2020, 3, 12)
    second = _predictions(spark, [(d, 900.0 if d == changed else v) for d, v in sales], tmp_path, dt.date(2020, 1, 1))
    assert all(first[d] == second[d] for d in first if d <= changed)
    assert any(first[d] != second[d] for d in first if d > changed)
    # January has no history and February fewer than 30 sales days before it.
    assert all((first[d] is None) == (d < dt.date(2020, 3, 1)) for d in first)


def test_constant_and_empty_series(spark, tmp_path):
    same = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), 50.0) for i in range(70)]
    assert all(abs(v - 50.0) < 1e-6 for v in _predictions(spark, same, tmp_path / "same", dt.date(2020, 2, 1)).values())
    assert _predictions(spark, [], tmp_path / "none", dt.date(2020, 2, 1)) == {}
