"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row

from roadsight.session import checkpoint_dir


def one_row(df: DataFrame) -> Row:
    """The single row of a global aggregate (bounded: one row by construction)."""
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one row, got {len(rows)}")
    return rows[0]


#: Rows that a task should get where it sorts or groups them.
TASK_ROWS = 100_000


def spread(df: DataFrame, rows: int, *keys: Column | str, each: int | None = None) -> DataFrame:
    """Deal about ``rows`` rows by ``keys`` to tasks of about ``each`` (else ``TASK_ROWS``), so that a task's memory does not grow with the table.

    Spark sizes tasks by their packed bytes, and rows of few different values pack into very few.
    """
    return df.repartition(rows // (each or TASK_ROWS) + 1, *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's shared checkpoint folder.

    Later actions read the written copy instead of recomputing upstream
    shuffles, and a lost executor cannot force a recomputation from raw input.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
