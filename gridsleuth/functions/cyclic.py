"""Cyclic (sine/cosine) encodings of calendar parts.

``cyc(x, p)`` places ``x`` on a circle of period ``p`` as ``sin(2*pi*x/p)`` and
``cos(2*pi*x/p)``.  The day period is 31 in every month; weekdays count from
Monday = 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def cyc(x: Column, period: float, name: str) -> list[Column]:
    angle = x * F.lit(2.0 * math.pi / period)
    return [F.sin(angle).alias(f"{name}_sin"), F.cos(angle).alias(f"{name}_cos")]


def date_features(d: Column, prefix: str, year_as_double: bool = False) -> list[Column]:
    """Seven columns: day, month and weekday on the circle, then the year."""
    year = F.year(d)
    return (
        cyc(F.dayofmonth(d) - 1, 31, f"{prefix}day")
        + cyc(F.month(d) - 1, 12, f"{prefix}month")
        + cyc(F.weekday(d), 7, f"{prefix}dayofweek")
        + [(year.cast("double") if year_as_double else year).alias(f"{prefix}year")]
    )


def datetime_features(ts: Column, prefix: str, year_as_double: bool = False) -> list[Column]:
    """Fifteen columns: the seven date columns, then hour, minute, second and minute of day."""
    h, m, s = F.hour(ts), F.minute(ts), F.second(ts)
    return (
        date_features(ts, prefix, year_as_double)
        + cyc(h, 24, f"{prefix}hour")
        + cyc(m, 60, f"{prefix}minute")
        + cyc(s, 60, f"{prefix}second")
        + cyc(h * 60 + m + s / F.lit(60.0), 1440, f"{prefix}minutes_day")
    )


def slot_features(month: Column, day: Column, slot: Column) -> list[Column]:
    """Six columns for a quarter-hour reading: month, day and slot (1-96) on the circle."""
    return cyc(month - 1, 12, "month") + cyc(day - 1, 31, "day") + cyc(slot - 1, 96, "time")
