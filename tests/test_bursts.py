"""Bursts of offences: found at once, and kept right while reports arrive."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from roadsight.operators import common
from roadsight.operators.bursts import find_bursts
from roadsight.plans import stream
from roadsight.sources.tables import read_offence_reports
from roadsight.streaming import bursts
from roadsight.streaming.bursts import BurstStream
from roadsight.streaming.ingest import REPORT
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir
from tests.helpers import report_rows

MIDNIGHT = dt.datetime(2022, 3, 2)


def _plain_bursts(times):
    runs = []
    for at in sorted(times):
        if runs and at - runs[-1][-1] <= dt.timedelta(minutes=15):
            runs[-1].append(at)
        else:
            runs.append([at])
    return {(r[0], r[-1], len(r)) for r in runs if len(r) >= 3}


def test_bursts_equal_a_plain_walk_through_the_incidents(spark):
    """Sites from quiet to busy: single days, runs past midnight and runs of several days."""
    rng = random.Random(5)
    sites = {site: [MIDNIGHT + dt.timedelta(minutes=rng.randrange(-2000, 2000)) for _ in range(n)] for site, n in enumerate([2, 40, 300, 900, 3000])}
    sites[9] = [MIDNIGHT + dt.timedelta(minutes=m) for m in (-15, 0, 15, 31, 31, 31)]
    rows = [(site, at) for site, times in sites.items() for at in times]
    moments = spark.createDataFrame(rows, "location_id int, occurred_at timestamp_ntz").groupBy("location_id", "occurred_at").agg(F.count("*").alias("n"))
    found = {tuple(r) for r in find_bursts(moments).select("location_id", "started_at", "ended_at", "incident_count").collect()}
    assert found == {(site, *burst) for site, times in sites.items() for burst in _plain_bursts(times)}


def test_a_busy_site_is_spread_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 20)
    tasks = []

    def watched(moments):
        tasks.append(moments.select(F.spark_partition_id()).distinct().count())
        return find_bursts(moments)

    monkeypatch.setattr(bursts, "find_bursts", watched)
    state = BurstStream(spark, tempfile.mkdtemp(prefix="roadsight-bursts-"))
    state.take(report_rows(spark, [
        {"report_id": i, "revision": 0, "location_id": 7, "time_raw": 8 + i % 5 / 100, "date_raw": f"2022.03.{i // 5 + 1}", "received_at": MIDNIGHT}
        for i in range(100)]).select(*REPORT.fieldNames()), 0)
    assert tasks[0] > 1
    assert [b.incident_count for b in state.bursts().collect()] == [5] * 20


def test_bursts_stay_right_when_reports_arrive_in_parts(spark):
    tables, work = data_dir("odd"), tempfile.mkdtemp(prefix="roadsight-bursts-")
    reports, part = read_offence_reports(spark, tables), F.pmod(F.xxhash64("report_id", "revision"), F.lit(3))
    for i in range(3):
        reports.where(part == i).coalesce(1).write.mode("append").parquet(f"{work}/in/offence_reports.parquet")
        found = stream.stream_offence_bursts(spark, f"{work}/in", f"{work}/state")
    assert_same(found, stream.OFFENCE_BURSTS_SQL, tables)


def test_a_burst_is_reported_once_and_withdrawn_by_a_correction(spark):
    """Made-up reports: (report, revision, site, clock time as hours.minutes)."""
    state = BurstStream(spark, tempfile.mkdtemp(prefix="roadsight-bursts-"))

    def take(number, *reports):
        before = state.notices().drop("run")
        state.take(report_rows(spark, [
            {"report_id": report, "revision": revision, "location_id": site, "time_raw": clock, "date_raw": "2022.03.02",
             "received_at": MIDNIGHT} for report, revision, site, clock in reports]).select(*REPORT.fieldNames()), number)
        new = state.notices().drop("run").exceptAll(before).collect()
        return sorted((n.change, n.location_id, n.started_at.strftime("%H:%M"), n.ended_at.strftime("%H:%M"), n.incident_count) for n in new)

    assert take(0, (1, 0, 7, 8.0), (2, 0, 7, 8.10), (3, 0, 8, 8.0)) == []
    first = (7, "08:00", "08:20", 3)
    assert take(1, (4, 0, 7, 8.20), (5, 0, 7, 8.50), (6, 0, 7, 8.55), (7, 0, 7, 9.0)) == [(1, *first), (1, 7, "08:50", "09:00", 3)]
    assert take(2, (8, 0, 7, 12.0), (4, 0, 7, 8.20)) == []  # neither a far incident nor a repeated report changes a burst
    joined = (7, "08:00", "09:00", 7)
    assert take(3, (9, 0, 7, 8.35)) == [(-1, 7, "08:00", "08:20", 3), (-1, 7, "08:50", "09:00", 3), (1, *joined)]  # a late one joins two
    assert take(3, (10, 0, 7, 9.05)) == []  # a micro-batch that was committed before a restart
    assert take(4, (9, 1, 8, 8.35), (2, 1, 8, 8.10)) == [(-1, *joined), (1, 7, "08:50", "09:00", 3)]  # moved to another site
    assert [tuple(b)[0::3] for b in state.bursts().collect()] == [(7, 3)]
