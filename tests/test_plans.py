"""Physical-plan checks: pruning, no row-wise Python, equi-joins for as-of lags."""

from roadsight.operators import forecast, risk, rolling
from roadsight.plans import ingest, series
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_site_counts_read_and_shuffle_only_needed_columns(spark):
    plan = _plan(risk.site_days(ingest.load_clean(spark, data_dir("sf0.001"), ingest.COUNT_COLUMNS)))
    assert "FileScan" in plan and "Exchange" in plan
    assert not any(c in plan for c in ("notes", "batch_name", "officer_id", "vehicle_type"))
    assert "EvalPython" not in plan


def test_asof_lags_use_equi_joins(spark):
    tables = data_dir("sf0.001")
    history = series.daily_series(spark, tables)
    dates = history.selectExpr("1L AS request_id", "location_id", "date_add(date, 3) AS date")
    plan = _plan(forecast.asof_lags(dates, history))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    tables = data_dir("sf0.001")
    a = sorted(map(tuple, ingest.load_clean(spark, tables).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = sorted(map(tuple, ingest.load_clean(spark, tables).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_dates_are_parsed_without_repeated_patterns(spark):
    """Once to tell whether a report is accepted, once for its time."""
    plan = _plan(ingest.load_clean(spark, data_dir("sf0.001")))
    assert "regexp_" not in plan and plan.count("RLIKE") <= 2


def test_series_read_the_reports_once(spark):
    """One scan gives the counts of every site and of the network, gaps filled."""
    tables = data_dir("sf0.001")
    for df in (series.daily_series(spark, tables), series.hourly_offence_counts(spark, tables)):
        assert _plan(df).count("FileScan") == 1


def test_rolling_windows_are_spread_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(rolling, "TASK_ROWS", 50)
    rows = spark.range(60).selectExpr("cast(id % 2 AS int) AS location_id", "timestamp_ntz'2022-03-01 08:00:00' + make_dt_interval(cast(id AS int) % 20, 0, cast(id AS int)) AS occurred_at")
    found = rolling.rolling_minutes(rows, [7, 14])
    assert found.rdd.getNumPartitions() > 1
    assert {r.n_incidents for r in found.where("date = '2022-03-20'").collect()} == {9, 12, 21}
