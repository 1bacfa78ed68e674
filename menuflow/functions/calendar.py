"""Calendar expressions: time grains, weekday numbering, month labels, cyclical features."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "year")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(date_col, grain: str) -> Column:
    """First day of the day, week (starting Monday), month or year holding the date."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    if grain == "day":
        return _col(date_col).cast("date")
    return F.date_trunc(grain, _col(date_col)).cast("date")


def previous_period_start(date_col, grain: str) -> Column:
    """First day of the calendar period just before the one holding the date."""
    start = period_start(date_col, grain)
    if grain == "day":
        return F.date_sub(start, 1)
    if grain == "week":
        return F.date_sub(start, 7)
    if grain == "month":
        return F.add_months(start, -1)
    return F.add_months(start, -12)


def next_period_start(start_col, grain: str) -> Column:
    """First day of the period after the one starting at ``start_col``."""
    if grain == "day":
        return F.date_add(_col(start_col), 1)
    if grain == "week":
        return F.date_add(_col(start_col), 7)
    if grain == "month":
        return F.add_months(_col(start_col), 1)
    return F.add_months(_col(start_col), 12)


def iso_weekday(date_col) -> Column:
    """Weekday numbered Monday 1 to Sunday 7."""
    return (F.weekday(_col(date_col)) + 1).cast("int")


def year_month_label(date_col) -> Column:
    """Month bucket written like 2015_01."""
    return F.date_format(_col(date_col), "yyyy_MM")


def hour_of_day(time_col) -> Column:
    """Hour of an HH:MM:SS time of day, as an integer."""
    return F.substring(_col(time_col), 1, 2).cast("int")


def cycle(value: Column, period: float, fn: str) -> Column:
    """sin or cos of 2 pi value / period."""
    angle = F.lit(2.0 * math.pi) * value.cast("double") / F.lit(float(period))
    return F.sin(angle) if fn == "sin" else F.cos(angle)


def in_range(date_col, start=None, end=None) -> Column:
    """Half-open date range [start, end); a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (_col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (_col(date_col) < F.lit(end).cast("date"))
    return cond
