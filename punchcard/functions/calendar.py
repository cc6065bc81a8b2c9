"""Calendar helpers for monthly reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column) -> Column:
    """First day of the day's calendar month, as a date."""
    return F.trunc(day, "month")


def months_since(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start``'s month to ``end``'s month (0 for the same month)."""
    return ((F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))).cast("int")
