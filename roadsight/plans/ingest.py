"""Ingest jobs: clean incident table, quarantine, tallies and clock decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.functions.clock import clock_hour, clock_minute, clock_text, clock_valid
from roadsight.operators import ingest as ops
from roadsight.operators.common import cut_lineage
from roadsight.session import shared_dir
from roadsight.sources.files import read_csv, read_raw_csv, write_csv, write_parquet
from roadsight.sources.tables import CLEAN_INCIDENTS, OFFENCE_REPORTS, read_offence_reports

# Dates, clock values and rejection reasons of the reports in ``latest``, in SQL.
PARSED_REPORTS_SQL = r"""
, parsed AS (
    SELECT *,
           regexp_replace(date_raw, '^\s+|\s+$', '', 'g') AS ds,
           CASE WHEN abs(time_raw) < 2e9 THEN CAST(floor(time_raw) AS INTEGER) END AS hh,
           CASE WHEN abs(time_raw) < 2e9 THEN CAST(round((time_raw - floor(time_raw)) * 100) AS INTEGER) END AS mi
    FROM latest
), dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(ds, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}')
                THEN try_strptime(ds, '%Y.%m.%d')::DATE END AS d
    FROM parsed
), flagged AS (
    SELECT *,
           d IS NULL AS bad_date,
           coalesce(time_raw IS NULL OR time_raw < 0 OR mi > 59, true) AS bad_time,
           coalesce(time_raw >= 24, false) AS time_over_24
    FROM dated
)
"""

# Clean incidents in SQL: latest revision per report, accepted when the date is a real
# year.month.day date and the clock value is 0 <= t < 24 with a minute of at most 59.
CLEAN_INCIDENTS_SQL = """
WITH latest AS (
    SELECT * FROM offence_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY revision DESC) = 1
)""" + PARSED_REPORTS_SQL

CLEAN_SELECT_SQL = """
SELECT report_id AS incident_id,
       (d + to_minutes(CAST(hh * 60 + mi AS BIGINT)))::TIMESTAMP AS occurred_at,
       offence_code, location_id, vehicle_type, officer_id
FROM flagged WHERE NOT (bad_date OR bad_time OR time_over_24)
"""

INGEST_OFFENCE_REPORTS_SQL = CLEAN_INCIDENTS_SQL + CLEAN_SELECT_SQL

QUARANTINE_REJECTED_REPORTS_SQL = CLEAN_INCIDENTS_SQL + """
SELECT report_id, revision, date_raw, time_raw, bad_date, bad_time, time_over_24
FROM flagged WHERE bad_date OR bad_time OR time_over_24
"""

REJECTION_REASON_COUNTS_SQL = CLEAN_INCIDENTS_SQL + """
, t AS (
    SELECT (SELECT count(*) FROM offence_reports) AS rows_read,
           count(*) AS reports,
           count(*) FILTER (WHERE NOT (bad_date OR bad_time OR time_over_24)) AS accepted,
           count(*) FILTER (WHERE bad_date OR bad_time OR time_over_24) AS rejected,
           count(*) FILTER (WHERE bad_date) AS bad_date,
           count(*) FILTER (WHERE bad_time) AS bad_time,
           count(*) FILTER (WHERE time_over_24) AS time_over_24
    FROM flagged
)
SELECT 'rows_read' AS measure, rows_read AS n FROM t
UNION ALL SELECT 'reports', reports FROM t
UNION ALL SELECT 'accepted', accepted FROM t
UNION ALL SELECT 'rejected', rejected FROM t
UNION ALL SELECT 'bad_date', bad_date FROM t
UNION ALL SELECT 'bad_time', bad_time FROM t
UNION ALL SELECT 'time_over_24', time_over_24 FROM t
UNION ALL SELECT 'superseded_rows', rows_read - reports FROM t
"""

REJECTIONS_BY_ARRIVAL_DAY_SQL = CLEAN_INCIDENTS_SQL + """
SELECT received_at::DATE AS received_date, count(*) AS rejected,
       count(*) FILTER (WHERE bad_date) AS bad_date, count(*) FILTER (WHERE bad_time) AS bad_time,
       count(*) FILTER (WHERE time_over_24) AS time_over_24
FROM flagged WHERE bad_date OR bad_time OR time_over_24 GROUP BY 1
"""

DECODE_CLOCK_TIMES_SQL = """
SELECT DISTINCT report_id, revision, time_raw,
       CAST(floor(time_raw) AS INTEGER) AS hour,
       CAST(round((time_raw - floor(time_raw)) * 100) AS INTEGER) AS minute,
       CASE WHEN time_raw >= 0 AND time_raw < 24 AND round((time_raw - floor(time_raw)) * 100) <= 59
            THEN lpad(CAST(CAST(floor(time_raw) AS INTEGER) AS VARCHAR), 2, '0') || '.' ||
                 lpad(CAST(CAST(round((time_raw - floor(time_raw)) * 100) AS INTEGER) AS VARCHAR), 2, '0')
       END AS time_text,
       (time_raw >= 0 AND time_raw < 24 AND round((time_raw - floor(time_raw)) * 100) <= 59) AS valid
FROM offence_reports WHERE time_raw IS NOT NULL
"""


# Session setting naming a clean incident table already written by
# ``ingest_offence_reports``; when set, jobs read it instead of re-deriving it.
CLEAN_TABLE_CONF = "spark.roadsight.cleanTable"


# What counts per site and time need of an incident.
COUNT_COLUMNS = ["occurred_at", "offence_code", "location_id"]


def load_clean(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Clean incidents of ``<tables_dir>/offence_reports.parquet``, all columns or only ``columns``.

    A production run ingests once and sets ``spark.roadsight.cleanTable`` to
    the written table, so later jobs skip the revision shuffle entirely.
    """
    stored = spark.conf.get(CLEAN_TABLE_CONF, None)
    if stored:
        return spark.read.schema(CLEAN_INCIDENTS).parquet(stored).select(*(columns or ops.CLEAN_COLUMNS))
    return ops.clean_incidents(read_offence_reports(spark, tables_dir), columns)


def ingest_offence_reports(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Clean the raw reports, write the clean and quarantine tables and the tally.

    Returns the clean incident table as written (read back from Parquet).
    """
    out_dir = out_dir or shared_dir(spark, "ingest")
    reports = read_offence_reports(spark, tables_dir)
    # One revision shuffle feeds all three outputs.
    flagged = cut_lineage(ops.flagged_latest(reports))
    write_parquet(ops.clean_from_flagged(flagged), f"{out_dir}/clean_incidents")
    write_parquet(ops.quarantine_from_flagged(flagged), f"{out_dir}/quarantine")
    write_parquet(ops.rejection_tally(reports, flagged).coalesce(1), f"{out_dir}/ingest_tally")
    return spark.read.schema(CLEAN_INCIDENTS).parquet(f"{out_dir}/clean_incidents")


def ingest_csv_uploads(spark: SparkSession, uploads: str, out_dir: str | None = None) -> DataFrame:
    """Ingest raw CSV uploads (untidy headers, spaces after delimiters) with their free-text notes.

    ``uploads`` is a file or folder. Writes the clean table and the quarantine;
    returns the former as written.
    """
    out_dir = out_dir or shared_dir(spark, "csv_ingest")
    reports = read_raw_csv(spark, uploads, OFFENCE_REPORTS)
    flagged = cut_lineage(ops.flagged_latest(reports, [*ops.CLEAN_FIELDS, "notes"]))
    write_parquet(ops.clean_from_flagged(flagged, ["notes"]), f"{out_dir}/clean_incidents")
    write_parquet(ops.quarantine_from_flagged(flagged), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean_incidents")


def quarantine_rejected_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.quarantined_reports(read_offence_reports(spark, tables_dir))


def rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rejection_tally(read_offence_reports(spark, tables_dir))


def decode_clock_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, minute, padded text and validity of every report revision's clock value."""
    t = F.col("time_raw")
    return (read_offence_reports(spark, tables_dir)
            .where(t.isNotNull())
            .select("report_id", "revision", "time_raw")
            .dropDuplicates(["report_id", "revision"])
            .select("report_id", "revision", "time_raw",
                    clock_hour(t).alias("hour"), clock_minute(t).alias("minute"),
                    clock_text(t).alias("time_text"), clock_valid(t).alias("valid")))


def export_clean_incidents_csv(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Write the clean table as headered CSV and read it back with its schema."""
    path = f"{out_dir or shared_dir(spark, 'clean_csv')}/clean_incidents_csv"
    write_csv(load_clean(spark, tables_dir), path)
    return read_csv(spark, path, CLEAN_INCIDENTS)
