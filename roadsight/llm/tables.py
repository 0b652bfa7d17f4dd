"""Stored intermediate tables, size-checked broadcasts and expression helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.session import shared_dir

#: Rows of a two-column key table that may be broadcast: some tens of MB in an executor.
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    Later steps read the written copy, so a lost executor costs no
    recomputation, and the planner knows the table's size.
    """
    path = shared_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored key table for broadcast when it has at most ``max_rows`` rows.

    Beyond that Spark joins it by a shuffle (with skew handling).
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"{base}_"
    return base


#: What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased words of a text: runs of ASCII letters, digits and non-ASCII characters.

    Null and empty texts have no words.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def spaced_words(text: Column) -> Column:
    """The words of :func:`words` as one string with single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, " "))


def count_words(spaced: Column) -> Column:
    """How many words a result of :func:`spaced_words` has."""
    return F.when(spaced == "", 0).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1)
