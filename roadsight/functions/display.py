"""Display labels for reports: dates, weekday names, hour lists and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def long_date_text(d: Column) -> Column:
    """e.g. 'Monday, January 01, 2024'."""
    return F.date_format(d, "EEEE, MMMM dd, yyyy")


def hours_text(hours: Column) -> Column:
    """An array of hours as '8:00, 12:00, 17:00'."""
    return F.array_join(F.transform(hours, lambda h: F.concat(h.cast("string"), F.lit(":00"))), ", ")


def tenths_text(numerator: Column, denominator: Column) -> Column:
    """The quotient of two whole numbers with one decimal, rounded half up, e.g. '3.5'."""
    n, d = numerator.cast("decimal(38,0)"), denominator.cast("decimal(38,0)")
    tenths = F.floor((n * 20 + d) / (d * 2)).cast("bigint")
    return F.concat(F.floor(tenths / 10).cast("string"), F.lit("."), (tenths % 10).cast("string"))


def percent_text(part: Column, whole: Column) -> Column:
    """A share of whole numbers as a one-decimal percentage, e.g. '35.9%'."""
    return F.concat(tenths_text(part * 100, whole), F.lit("%"))
