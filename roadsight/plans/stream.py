"""Jobs that take reports as they arrive: the streaming ingest with its live views, and the batch upsert.

Every job goes on from a lasting folder when one is given, so a stopped run is
resumed by simply starting the job again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadsight.operators.common import cut_lineage
from roadsight.operators.ingest import clean_from_flagged, flag_reports, quarantine_from_flagged
from roadsight.operators.upsert import ReportLog
from roadsight.plans.sites import CLEAN_CTE_SQL
from roadsight.session import shared_dir
from roadsight.sources.tables import CLEAN_INCIDENTS, read_offence_reports
from roadsight.streaming import ingest as st
from roadsight.streaming.bursts import BurstStream
from roadsight.streaming.cube import CALENDAR, CODES, GROUPS, IncidentCube

STREAM_DIR_SETTING = "spark.roadsight.streamDir"

INCIDENT_CUBE_LEVEL_SQL = """
SELECT '{level}' AS level, {columns}, count(*) AS n, count(DISTINCT occurred_at::DATE) AS active_days FROM parts GROUP BY ALL HAVING count(*) > 0
"""

INCIDENT_CUBE_SQL = CLEAN_CTE_SQL + """
, parts AS (SELECT *, CAST(year(occurred_at) AS INTEGER) AS year, CAST(month(occurred_at) AS INTEGER) AS month FROM clean)
""" + "UNION ALL".join(INCIDENT_CUBE_LEVEL_SQL.format(
    level=",".join([*codes, *calendar]) or "total",
    columns=", ".join(c if c in [*codes, *calendar] else f"NULL AS {c}" for c in [*CODES, "year", "month"]))
    for codes in GROUPS for calendar in CALENDAR)

OFFENCE_BURSTS_SQL = CLEAN_CTE_SQL + """
, gaps AS (
  SELECT location_id, occurred_at, occurred_at - lag(occurred_at) OVER (PARTITION BY location_id ORDER BY occurred_at) AS gap
  FROM clean WHERE location_id IS NOT NULL),
runs AS (
  SELECT *, count(*) FILTER (gap > INTERVAL 15 MINUTE) OVER (PARTITION BY location_id ORDER BY occurred_at) AS run FROM gaps)
SELECT location_id, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS incident_count
FROM runs GROUP BY location_id, run HAVING count(*) >= 3
"""


def report_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> st.ReportStream:
    """The stream's state after all reports in ``tables_dir`` are taken.

    ``folder`` (or the setting ``spark.roadsight.streamDir``) names its lasting
    folder, which all stream jobs over the same reports may share, one at a
    time; without it every job starts anew.
    """
    stream = st.ReportStream(spark, folder or spark.conf.get(STREAM_DIR_SETTING, None) or shared_dir(spark, "report_stream"))
    stream.run(f"{tables_dir.rstrip('/')}/offence_reports.parquet")
    return stream


def _publish(spark: SparkSession, latest: DataFrame, folder: str) -> DataFrame:
    """Write the clean table and the quarantine of flagged reports; return the former as written."""
    flagged = cut_lineage(latest)
    out = f"{folder.rstrip('/')}/tables/{uuid.uuid4().hex}"
    quarantine_from_flagged(flagged).write.parquet(f"{out}/quarantine")
    clean_from_flagged(flagged).write.parquet(f"{out}/clean_incidents")
    return spark.read.schema(CLEAN_INCIDENTS).parquet(f"{out}/clean_incidents")


def stream_ingest_offence_reports(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The clean incident table of all streamed reports; it and the quarantine are written beside the log."""
    stream = report_stream(spark, tables_dir, folder)
    return _publish(spark, stream.current(), stream.folder)


def stream_daily_location_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return st.daily_location_counts(report_stream(spark, tables_dir, folder).changes())


def stream_location_risk(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return st.location_risk(report_stream(spark, tables_dir, folder).changes())


def stream_rejection_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return st.rejection_counts(report_stream(spark, tables_dir, folder).changes())


def stream_hourly_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return st.hourly_counts(report_stream(spark, tables_dir, folder).changes())


def upsert_report_revisions(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Merge all new upload batches into the report log; return the clean incident table.

    ``log_dir`` (or the setting ``spark.roadsight.reportLog``) names a lasting
    folder, from which the next run goes on; without it every run starts anew.
    The clean table and the quarantine are written beside the log.
    """
    folder = log_dir or spark.conf.get("spark.roadsight.reportLog", None) or shared_dir(spark, "report_log")
    log = ReportLog(spark, folder)
    log.merge(read_offence_reports(spark, tables_dir))
    return _publish(spark, flag_reports(log.current()), folder)


def incident_cube(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Refresh the stored cube of incidents with the reports that it lacks; all its levels.

    ``folder`` names the cube's lasting folder; without it the cube starts anew.
    """
    cube = IncidentCube(spark, folder or shared_dir(spark, "incident_cube"))
    cube.run(f"{tables_dir.rstrip('/')}/offence_reports.parquet")
    return cube.levels()


def stream_offence_bursts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Bursts of offences at a site, such as a checkpoint or a street race makes, after all streamed reports.

    The notices that reported and withdrew them are kept in ``folder``, from
    which the next run goes on; without it every run starts anew.
    """
    stream = BurstStream(spark, folder or shared_dir(spark, "burst_stream"))
    stream.run(f"{tables_dir.rstrip('/')}/offence_reports.parquet")
    return stream.bursts()
