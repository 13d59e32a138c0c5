"""Date helpers: billing-cycle arithmetic, month keys and the evaluation date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_days(d: Column, n: Column | int) -> Column:
    """``d`` plus ``n`` days. ``date_add`` takes an int, so wide counts are cast."""
    if isinstance(n, int):
        return F.date_add(d, F.lit(n))
    return F.date_add(d, n.cast("int"))


def add_cycles(d: Column, cycles: Column | int, cycle_days: int) -> Column:
    """Date ``cycles`` whole billing cycles after ``d``."""
    if isinstance(cycles, int):
        return add_days(d, cycles * cycle_days)
    return add_days(d, cycles.cast("int") * F.lit(cycle_days))


def days_between(later: Column, earlier: Column) -> Column:
    """Signed day difference ``later - earlier``; negative means early."""
    return F.datediff(later, earlier)


def month_key(d: Column) -> Column:
    """Year-month label such as '2024-03'."""
    return F.date_format(d, "yyyy-MM")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The evaluation date as a literal; today's date when not given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)
