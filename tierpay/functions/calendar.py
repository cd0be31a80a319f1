"""Calendar columns derived from a date: period, week bounds and ISO week."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def week_monday(d: Column) -> Column:
    """Monday on or before the date (``weekday`` is 0 for Monday)."""
    return F.date_sub(d, F.weekday(d))


def calendar_columns(d: Column) -> dict[str, Column]:
    """Monday, Friday (Monday + 4), calendar quarter and year, ISO week of a date.

    The period comes from the date itself, not from its Monday, and the ISO
    week is paired with the calendar year (2024-12-30 is week 1 of 2024).
    """
    monday = week_monday(d)
    return {
        "week_start_date": monday,
        "week_end_date": F.date_add(monday, 4),
        "quarter": F.quarter(d).cast(T.LongType()),
        "year": F.year(d).cast(T.LongType()),
        "week_number": F.weekofyear(d).cast(T.LongType()),
    }
