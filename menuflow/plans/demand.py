"""Expected uses of each ingredient on each day of the coming week, to plan purchases.

An ingredient's mean uses per sales day are scaled by two factors of the whole kitchen: how
busy the weekday usually is, and how busy the last four weeks were. Single ingredients are
used too rarely for factors of their own. Both factors are drawn towards one by a few average
days, so short histories give steady forecasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuflow.operators.ingredients import usage_by_day
from menuflow.plans.reports import filter_date_range

DAYS_AHEAD = 7
RECENT_DAYS = 28
# Average days added to the sales days behind each factor.
ADDED_WEEKDAYS = 4
ADDED_RECENT = 28


def _day_factors(history: DataFrame, start: dt.date) -> tuple[int, list[float]]:
    """The number of days with uses, and how busy each day from ``start`` on should be against their mean."""
    days = history.groupBy("order_date").agg(F.sum("uses").alias("uses"))
    groups = [F.weekday("order_date") == (start + dt.timedelta(i)).weekday() for i in range(DAYS_AHEAD)]
    groups.append(F.col("order_date") >= start - dt.timedelta(RECENT_DAYS))
    sums = [F.struct(F.count_if(g).alias("days"), F.sum(F.when(g, F.col("uses")).otherwise(0)).alias("uses")) for g in groups]
    row = days.agg(F.count(F.lit(1)).alias("days"), F.sum("uses").alias("uses"), F.array(*sums).alias("groups")).first()
    if not row.days:
        return 0, [0.0] * DAYS_AHEAD
    mean = row.uses / row.days
    added = [ADDED_WEEKDAYS] * DAYS_AHEAD + [ADDED_RECENT]
    *weekdays, level = [(g.uses / mean + more) / (g.days + more) for g, more in zip(row.groups, added)]
    return row.days, [w * level for w in weekdays]


def ingredient_demand(ingredient_usage: DataFrame, start: dt.date) -> DataFrame:
    """(order_date, ingredient, predicted, actual) for the week from ``start`` and every ingredient used before.

    Predictions use only the mart's rows dated before ``start``. ``actual`` counts the day's
    uses, 0 where there are none yet.
    """
    usage = usage_by_day(filter_date_range(ingredient_usage, None, start + dt.timedelta(DAYS_AHEAD)))
    history = usage.where(F.col("order_date") < F.lit(start))
    days, factors = _day_factors(history, start)
    means = history.groupBy("ingredient").agg((F.sum("uses") / F.lit(max(days, 1))).alias("mean"))
    expected = means.select("ingredient", "mean", F.posexplode(F.array(*map(F.lit, factors))).alias("ahead", "factor")).select(
        F.date_add(F.lit(start), F.col("ahead")).alias("order_date"), "ingredient", (F.col("mean") * F.col("factor")).alias("predicted")
    )
    actual = usage.where(F.col("order_date") >= F.lit(start))
    return expected.join(actual, ["order_date", "ingredient"], "left").select(
        "order_date", "ingredient", "predicted", F.coalesce("uses", F.lit(0)).cast("long").alias("actual")
    )
