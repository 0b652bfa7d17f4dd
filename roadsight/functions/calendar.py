"""Calendar parts, weekend flags, weekday names and hour-of-day schemes.

Weekdays are numbered Monday = 0 to Sunday = 6 (Spark's ``weekday``), never
Spark's ``dayofweek`` where Sunday is 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first (index = weekday number).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# The three hour-of-day schemes the project reports on.
DAY_PART_SCHEMES = ("right_closed", "left_closed", "day_night")


def weekend_flag(dow: Column, override: Column | None = None) -> Column:
    """1 on Saturday and Sunday, else 0; a supplied flag wins."""
    derived = F.when(dow >= 5, 1).otherwise(0)
    if override is None:
        return derived
    return F.coalesce(override.cast("int"), derived)


def calendar_columns(ts: Column, with_hour: bool = True) -> dict[str, Column]:
    """Named calendar parts of a timestamp or date column."""
    cols = {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "day_of_week": F.weekday(ts),
        "day_of_year": F.dayofyear(ts),
        "week_of_year": F.weekofyear(ts),
    }
    if with_hour:
        cols["hour"] = F.hour(ts)
    return cols


def day_part(hour: Column, scheme: str) -> Column:
    """Label an hour under one of the three schemes."""
    if scheme == "right_closed":
        return (F.when(hour.between(1, 6), "night")
                .when(hour.between(7, 12), "morning")
                .when(hour.between(13, 18), "afternoon")
                .when(hour.between(19, 23), "evening"))
    if scheme == "left_closed":
        return (F.when(hour.between(0, 5), "early morning")
                .when(hour.between(6, 11), "morning")
                .when(hour.between(12, 17), "afternoon")
                .when(hour.between(18, 23), "evening"))
    if scheme == "day_night":
        return F.when(hour.between(6, 17), "Day").otherwise("Night")
    raise ValueError(f"unknown day-part scheme {scheme!r}")
