"""Bounded-error estimates checked against exact answers, and forecaster quality."""

import pytest
from pyspark.sql import functions as F

from roadsight.plans import approx, forecast
from roadsight.plans.ingest import load_clean
from roadsight.sources.tables import read_offence_reports
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_distinct_officer_estimates_are_close(spark, tables):
    est = {r.location_id: r.n_officers_est for r in approx.approx_distinct_officers_per_location(spark, tables).collect()}
    exact = {r.location_id: r.n for r in load_clean(spark, tables)
             .where("location_id IS NOT NULL AND officer_id IS NOT NULL")
             .groupBy("location_id").agg(F.count_distinct("officer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_threshold_estimate_rank(spark, tables):
    row = approx.approx_hotspot_threshold(spark, tables).collect()[0]
    counts = sorted(r.n for r in load_clean(spark, tables).where("location_id IS NOT NULL")
                    .groupBy("location_id").agg(F.count("offence_code").alias("n")).collect())
    n_loc = len(counts)
    assert row.n_locations == n_loc
    ranks = [i + 1 for i, c in enumerate(counts) if c == row.threshold_est]
    assert any(abs(r - 0.8 * n_loc) <= max(1, 0.01 * n_loc) for r in ranks)
    assert row.n_hotspots == sum(c >= row.threshold_est for c in counts)


def test_quartile_estimates_rank(spark, tables):
    raw = read_offence_reports(spark, tables)
    for r in approx.approx_column_quartiles(spark, tables).collect():
        values = sorted(x[0] for x in raw.where(F.col(r.column_name).isNotNull())
                        .select(F.col(r.column_name).cast("double")).collect())
        n = len(values)
        assert r["count"] == n
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks
            target = q * n
            gap = 0.0 if ranks[0] <= target <= ranks[-1] else min(abs(ranks[0] - target), abs(ranks[-1] - target))
            assert gap <= 0.005 * n


def test_heavy_hitters(spark, tables):
    got = {r.offence_code: r.n_est for r in approx.approx_top_offence_codes(spark, tables).collect()}
    coded = load_clean(spark, tables).where("offence_code IS NOT NULL")
    total = coded.count()
    exact = {r.offence_code: r["count"] for r in coded.groupBy("offence_code").count().collect()}
    for code, n in exact.items():
        if n >= 0.01 * total:
            assert code in got and abs(got[code] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert code not in got


def test_forecaster_beats_train_mean_on_test_days(spark, tables):
    rows = {r.split: r for r in forecast.train_daily_forecaster(spark, tables).collect()}
    assert set(rows) == {"train", "validation", "test"}
    assert rows["test"].rmse < rows["test"].baseline_rmse
    back = forecast.forecaster_backtest(spark, tables)
    assert back.where("predicted IS NULL").count() == 0
