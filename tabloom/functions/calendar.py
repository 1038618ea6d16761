"""Calendar features derived from a date and, in some cases, climate parameters."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    dayofyear,
    greatest,
    month,
    sin,
    weekday,
    when,
)

# The months of each season, and the mean length of a year in days.
HOLIDAY_MONTHS = (1, 5, 8, 12)
WINTER_MONTHS = (12, 1, 2, 3)
STORM_MONTHS = (8, 9)
DAYS_PER_YEAR = 365.25


def holiday_ratio(date: Column) -> Column:
    """Return 1 at weekends, 0.5 on other days of a holiday month, and 0 otherwise."""
    is_weekend = (weekday(date) >= 5).cast("double")
    return greatest(is_weekend, month(date).isin(*HOLIDAY_MONTHS).cast("double") * 0.5)


def day_label(date: Column) -> Column:
    """Return ``holiday`` if the holiday ratio is at least 0.5, otherwise ``weekday``."""
    return when(holiday_ratio(date) >= 0.5, "holiday").when(date.isNotNull(), "weekday")


def is_winter(date: Column) -> Column:
    """Return whether the date falls in a winter month."""
    return month(date).isin(*WINTER_MONTHS)


def storm_level(date: Column, weight: Column) -> Column:
    """Return ``weight`` in the storm season and 0 outside it."""
    return month(date).isin(*STORM_MONTHS).cast("double") * weight


def is_in_season(
    date: Column, from_month: Column, from_day: Column, to_month: Column, to_day: Column
) -> Column:
    """Return whether the date falls in an inclusive annual date range. The range cannot cross a year boundary."""
    return (month(date) * 100 + dayofmonth(date)).between(
        from_month * 100 + from_day, to_month * 100 + to_day
    )


def annual_sine_wave(
    date: Column, bias: Column, amplitude: Column, phase: Column
) -> Column:
    """Return a sine wave with a period of one year. ``phase`` is measured in years."""
    return bias + amplitude * sin(
        (dayofyear(date) / DAYS_PER_YEAR + phase) * (2 * math.pi)
    )
