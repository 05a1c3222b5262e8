"""Column expressions for calendar features and week alignment."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days of the week are numbered from Monday (0) to Sunday (6).
FRIDAY = 4


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return the 13 calendar features keyed by name. All are null for a null date.

    ``week_of_year`` is the ISO week while ``year`` is the calendar year, so the first days of
    January can be week 53 of the new year. Flags are encoded as 0 or 1 for use as model inputs.
    """
    month = F.month(date)
    weekday = F.weekday(date)
    day = F.dayofmonth(date)
    return {
        "year": F.year(date),
        "month": month,
        "day_of_week": weekday,
        "day_of_month": day,
        "week_of_year": F.weekofyear(date),
        "is_weekend": (weekday > FRIDAY).cast("int"),
        "is_month_start": (day == 1).cast("int"),
        "is_month_end": (date == F.last_day(date)).cast("int"),
        "quarter": F.quarter(date),
        **cyclical_columns("month", month, period=12),
        **cyclical_columns("dow", weekday, period=7),
    }


def cyclical_columns(prefix: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a cyclical value as sine and cosine, so that e.g. December is adjacent to January."""
    angle = value * (math.tau / period)
    return {f"{prefix}_sin": F.sin(angle), f"{prefix}_cos": F.cos(angle)}


def friday_of_week(date: Column) -> Column:
    """Return the Friday of the date's Monday-to-Sunday week."""
    return F.date_add(date, FRIDAY - F.weekday(date))


def friday_on_or_after(date: Column) -> Column:
    """Return the last day of the date's Saturday-to-Friday trading week."""
    return F.next_day(F.date_sub(date, 1), "Fri")
