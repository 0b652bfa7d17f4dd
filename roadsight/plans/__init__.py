"""Whole jobs: each reads a folder of tables and returns a result DataFrame.

Every job takes ``(spark, tables_dir)``.  Jobs that also write artifacts put
them under a fresh folder inside the session's checkpoint directory (see
:mod:`roadsight.session`).  The ``*_SQL`` constants next to some jobs state the
same result in plain SQL over the raw tables; the test-suite runs them in
DuckDB and compares.
"""
