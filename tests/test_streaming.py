"""Restart safety of the streaming ingest and of the batch upsert."""

import tempfile

from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir
from pyspark.sql import functions as F

from roadsight.operators import ingest
from roadsight.operators.upsert import ReportLog
from roadsight.plans import series, sites, stream
from roadsight.plans.ingest import REJECTIONS_BY_ARRIVAL_DAY_SQL, load_clean
from roadsight.sources.tables import read_offence_reports
from roadsight.streaming import ingest as st


def test_stream_jobs_equal_their_batch_twins_after_a_stop(spark):
    """The folder first holds a part of the reports; the rest, late and corrected ones included, arrives between runs."""
    tables = data_dir("odd")
    reports = read_offence_reports(spark, tables)
    work = tempfile.mkdtemp(prefix="roadsight-stream-")
    landing, state = f"{work}/in", f"{work}/state"
    part = F.pmod(F.xxhash64("report_id", "revision"), F.lit(3))
    for i in range(3):
        reports.where(part == i).repartition(2).write.mode("append").parquet(f"{landing}/offence_reports.parquet")
        if i < 2:
            st.ReportStream(spark, state).run(f"{landing}/offence_reports.parquet", files_per_batch=1)
    assert spark_rows(stream.stream_ingest_offence_reports(spark, landing, state)) == spark_rows(load_clean(spark, tables))
    quarantine = spark.read.parquet(f"{state}/tables/*/quarantine")
    assert spark_rows(quarantine) == spark_rows(ingest.quarantined_reports(reports))
    for job, sql in [
        (stream.stream_daily_location_counts, series.DAILY_COUNTS_WITH_INCIDENTS_SQL),
        (stream.stream_location_risk, sites.LOCATION_RISK_RANKING_SQL),
        (stream.stream_rejection_counts, REJECTIONS_BY_ARRIVAL_DAY_SQL),
        (stream.stream_hourly_counts, series.HOURLY_OFFENCE_COUNTS_SQL + " WHERE n > 0"),
    ]:
        assert_same(job(spark, landing, state), sql, tables)


def test_cube_stays_right_when_reports_arrive_in_parts(spark):
    """Late and corrected reports come between refreshes; every level then equals a fresh count."""
    tables, work = data_dir("odd"), tempfile.mkdtemp(prefix="roadsight-cube-")
    reports, part = read_offence_reports(spark, tables), F.pmod(F.xxhash64("report_id", "revision"), F.lit(3))
    for i in range(3):
        reports.where(part == i).coalesce(1).write.mode("append").parquet(f"{work}/in/offence_reports.parquet")
        levels = stream.incident_cube(spark, f"{work}/in", f"{work}/cube")
    assert_same(levels, stream.INCIDENT_CUBE_SQL, tables)


def test_stream_takes_an_uncommitted_batch_again_and_a_committed_one_once(spark):
    reports = read_offence_reports(spark, data_dir("sf0.001")).select(*st.REPORT.fieldNames())
    state = st.ReportStream(spark, tempfile.mkdtemp(prefix="roadsight-stream-"))
    # What a run leaves behind that stopped before its commit.
    reports.where("report_id % 2 = 0").withColumn("replaced", F.lit(None).cast(st.LOG["replaced"].dataType)).write.parquet(
        f"{state.folder}/revisions/run=stopped")
    for _ in range(2):
        state.take(reports, 0)
    assert spark_rows(ingest.clean_from_flagged(state.current())) == spark_rows(load_clean(spark, data_dir("sf0.001")))
    assert state.changes().agg(F.sum("rows")).first()[0] == reports.select("report_id").distinct().count()


def _clean(log):
    return spark_rows(ingest.clean_from_flagged(ingest.flag_reports(log.current())))


def test_upsert_takes_late_batches_in_any_order_and_resumes(spark):
    tables = data_dir("sf0.001")
    reports = read_offence_reports(spark, tables)
    log = ReportLog(spark, tempfile.mkdtemp(prefix="roadsight-upsert-"))
    part = F.pmod(F.xxhash64("batch_name"), F.lit(3))
    assert log.merge(reports.where(part == 2)) > 0
    log.append(reports.where(part == 0))  # stopped before the commit: nothing of it counts
    assert log.merge(reports.where(part != 1)) == reports.where(part == 0).select("batch_name").distinct().count()
    assert log.merge(reports) > 0  # also holds batches that arrived before those merged first
    assert _clean(log) == spark_rows(load_clean(spark, tables))
    assert log.merge(reports) == 0
    assert _clean(log) == spark_rows(load_clean(spark, tables))


def test_upsert_job_goes_on_from_its_lasting_folder(spark):
    folder = tempfile.mkdtemp(prefix="roadsight-upsert-")
    first = stream.upsert_report_revisions(spark, data_dir("sf0.001"), folder)
    again = stream.upsert_report_revisions(spark, data_dir("sf0.001"), folder)
    assert spark_rows(first) == spark_rows(again) == spark_rows(load_clean(spark, data_dir("sf0.001")))
