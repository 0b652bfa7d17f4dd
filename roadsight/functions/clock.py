"""Decoding of the raw HH.MM clock value and the year.month.day date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date as typed by officers: 4-digit year, 1- or 2-digit month and day.
DOTTED_DATE = r"^\s*[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}\s*$"
# A date as sent by API clients: exactly YYYY-MM-DD.
ISO_DATE = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"

_INT_RANGE = 2_000_000_000.0


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clock_hour(t: Column) -> Column:
    """Whole hours of an HH.MM value; null when it cannot be an hour at all."""
    return F.when(F.abs(t) < _INT_RANGE, F.floor(t).cast("int"))


def clock_minute(t: Column) -> Column:
    """Minutes of an HH.MM value: the two written decimals, rounded.

    8.1 is stored as 8.0999..., so truncation would give 9; rounding gives 10.
    """
    return F.when(F.abs(t) < _INT_RANGE, F.round((t - F.floor(t)) * 100).cast("int"))


def clock_valid(t: Column) -> Column:
    """True for a clock value 0 <= t < 24 whose minute is at most 59."""
    return F.coalesce(t.isNotNull() & (t >= 0) & (t < 24) & (clock_minute(t) <= 59),
                      F.lit(False))


def clock_text(t: Column) -> Column:
    """Zero-padded 'HH.MM' text of a valid clock value, else null."""
    return F.when(clock_valid(t),
                  F.format_string("%02d.%02d", clock_hour(t), clock_minute(t)))


def dotted_date(text: Column) -> Column:
    """Parse year.month.day text (trimmed) into a DATE; null when not a real date."""
    return F.when(text.rlike(DOTTED_DATE), F.translate(text, ".", "-").try_cast("date"))


def iso_date(text: Column) -> Column:
    """Parse strict YYYY-MM-DD text (trimmed) into a DATE; null when invalid."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def time_on(day: Column, t: Column) -> Column:
    """The timestamp of an HH.MM clock value on a date; null when either is invalid."""
    return F.when(clock_valid(t), day.cast("timestamp_ntz") + F.make_dt_interval(hours=clock_hour(t), mins=clock_minute(t)))


def occurrence_time(date_text: Column, t: Column) -> Column:
    """Timestamp of an offence from its date text and HH.MM clock value.

    Null when either part is invalid.
    """
    return time_on(dotted_date(date_text), t)
