"""Calendar features. Each function maps a date to named columns, ready for `withColumns`."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    date_sub,
    datediff,
    dayofmonth,
    dayofyear,
    element_at,
    last_day,
    lit,
    quarter,
    sin,
    weekday,
    weekofyear,
    year,
)

from panelcast.functions.numeric import flag

# Season for each month, starting with January.
SEASONS = (
    "Winter",
    "Winter",
    "Spring",
    "Spring",
    "Spring",
    "Summer",
    "Summer",
    "Summer",
    "Fall",
    "Fall",
    "Fall",
    "Winter",
)

# Weekdays are numbered from Monday = 0.
THURSDAY = 3
SATURDAY = 5


def season(date: Column) -> Column:
    return element_at(lit(list(SEASONS)), F.month(date))


def is_weekend(date: Column) -> Column:
    return weekday(date) >= SATURDAY


def date_parts(date: Column) -> dict[str, Column]:
    """Extract the five date parts used as features by the baseline models."""
    return {
        "year": year(date),
        "month": F.month(date),
        "day": dayofmonth(date),
        "dayofweek": weekday(date),
        "dayofyear": dayofyear(date),
    }


def calendar_periods(date: Column) -> dict[str, Column]:
    """Build week, month, quarter, season and holiday features for a date.

    `is_holiday`, `is_thanksgiving_week` and `is_black_friday` are placeholders for a retailer's own
    holiday calendar and are always 0; `thanksgiving_days` flags the actual dates.
    """
    month = F.month(date)
    day = dayofmonth(date)
    month_end = last_day(date)
    return {
        "weekofyear": weekofyear(date),
        "quarter": quarter(date),
        "is_weekend": flag(is_weekend(date)),
        "is_weekday": flag(~is_weekend(date)),
        "is_month_start": flag(day == 1),
        "is_month_end": flag(date == month_end),
        "is_quarter_start": flag((day == 1) & (month % 3 == 1)),
        "is_quarter_end": flag((date == month_end) & (month % 3 == 0)),
        "season": season(date),
        "is_holiday": lit(0),
        "is_christmas_week": flag((month == 12) & (day >= 20)),
        "is_new_year_week": flag((month == 1) & (day <= 7)),
        "is_thanksgiving_week": lit(0),
        "is_black_friday": lit(0),
        "days_to_month_end": datediff(month_end, date),
        "days_from_month_start": day,
    }


def calendar_cycles(date: Column) -> dict[str, Column]:
    """Cyclically encode month, weekday and day of year, so December is adjacent to January."""
    parts = date_parts(date)
    features = {}
    for part, period in {"month": 12, "dayofweek": 7, "dayofyear": 365}.items():
        angle = 2 * math.pi * parts[part] / period
        features |= {f"{part}_sin": sin(angle), f"{part}_cos": cos(angle)}
    return features


def thanksgiving_days(date: Column) -> dict[str, Column]:
    """Flag Thanksgiving (the fourth Thursday of November) and Black Friday (the day after)."""
    return {
        "on_thanksgiving": flag(_is_thanksgiving(date)),
        "on_black_friday": flag(_is_thanksgiving(date_sub(date, 1))),
    }


def _is_thanksgiving(date: Column) -> Column:
    in_fourth_week = dayofmonth(date).between(22, 28)
    return (F.month(date) == 11) & in_fourth_week & (weekday(date) == THURSDAY)
