"""Ingredient demand on made-up sales with a weekly rhythm."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from menuflow.plans.demand import ingredient_demand

START = dt.date(2015, 3, 2)


def _usage(spark, days: int, more_later: int = 0):
    """Salt 10 times a day and 30 on Fridays, basil a fifth of that; closed on Mondays. ``more_later`` adds uses from START on."""
    rows = []
    for i in range(days):
        day = dt.date(2015, 1, 1) + dt.timedelta(i)
        uses = 0 if day.weekday() == 0 else 30 if day.weekday() == 4 else 10
        uses += more_later if day >= START else 0
        rows += [(day, "salt", uses), (day, "basil", uses // 5)]
    counted = spark.createDataFrame(rows, "order_date date, ingredient string, n int").where("n > 0")
    return counted.select("order_date", "ingredient", F.explode(F.sequence(F.lit(1), "n"))).select(
        "order_date", "ingredient", F.date_format("order_date", "yyyy_MM").alias("year_month")
    )


def test_forecast_follows_the_week_and_never_looks_ahead(spark):
    rows = {(r.order_date, r.ingredient): r for r in ingredient_demand(_usage(spark, 70), START).collect()}
    assert len(rows) == 14 and {d for d, _ in rows} == {START + dt.timedelta(i) for i in range(7)}
    history = [10 + 20 * (d.weekday() == 4) for d in (dt.date(2015, 1, 1) + dt.timedelta(i) for i in range(60)) if d.weekday()]
    flat = {"salt": sum(history) / len(history), "basil": sum(history) / len(history) / 5}
    open_days = [r for (day, _), r in rows.items() if day.weekday()]
    assert sum((r.predicted - r.actual) ** 2 for r in open_days) < 0.5 * sum((flat[r.ingredient] - r.actual) ** 2 for r in open_days)
    assert [rows[START, i].actual for i in ("salt", "basil")] == [0, 0]

    changed = ingredient_demand(_usage(spark, 70, more_later=50), START).collect()
    assert all(math.isclose(r.predicted, rows[r.order_date, r.ingredient].predicted) for r in changed)
    assert {r.actual for r in changed if r.ingredient == "salt"} == {50, 60, 80}


def test_no_history_gives_no_forecast(spark):
    assert ingredient_demand(_usage(spark, 70), dt.date(2015, 1, 1)).isEmpty()
    assert ingredient_demand(_usage(spark, 70), dt.date(2015, 1, 2)).count() == 14
