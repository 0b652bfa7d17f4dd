"""Small hand-made cases with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from roadsight.functions.clock import clock_hour, clock_minute, clock_valid, occurrence_time
from roadsight.operators import classify, forecast, ingest, metrics, outlook, risk, series
from tests.helpers import clean_rows, report_rows, ts


def test_clock_times_round_minutes(spark):
    cases = [("2023.01.05", 8.5, "08:50"), ("2023.1.5", 8.3, "08:30"), ("2023.01.05", 8.1, "08:10"),
             ("2023.01.05", 23.59, "23:59"), ("2023.01.05", 8.6, None), ("2023.01.05", 9.75, None),
             ("2023.01.05", 24.0, None), ("2023.01.05", None, None), ("2023.02.30", 8.3, None),
             (" 2023.05.04", 17.05, "17:05"), ("2023-05-04", 8.0, None), ("04.05.2023", 8.0, None),
             ("2023.05.04", -0.5, None)]
    df = spark.createDataFrame([(d, t) for d, t, _ in cases], "d string, t double")
    got = [r.x for r in df.select(F.date_format(occurrence_time(F.col("d"), F.col("t")), "HH:mm").alias("x"))
           .collect()]
    assert got == [want for _, _, want in cases]


def test_clock_decoding_parts(spark):
    df = spark.createDataFrame([(8.1,), (8.05,), (23.59,), (24.3,), (-1.2,)], "t double")
    rows = df.select(clock_hour(F.col("t")), clock_minute(F.col("t")), clock_valid(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(8, 10, True), (8, 5, True), (23, 59, True), (24, 30, False),
                                        (-2, 80, False)]


def test_latest_revision_wins_and_rejection_is_not_undone(spark):
    base = {"received_at": ts(2024, 1, 1), "batch_name": "b", "offence_code": "7 24 ", "location_id": 1,
            "vehicle_type": 2, "officer_id": "TK-1"}
    rows = [
        {**base, "report_id": 1, "revision": 0, "date_raw": "2024.1.2", "time_raw": 8.1},
        {**base, "report_id": 1, "revision": 0, "date_raw": "2024.1.2", "time_raw": 8.1},
        {**base, "report_id": 1, "revision": 1, "date_raw": "2024.01.03", "time_raw": 9.5},
        {**base, "report_id": 2, "revision": 0, "date_raw": "2024.01.03", "time_raw": 9.5},
        {**base, "report_id": 2, "revision": 1, "date_raw": "2024.02.30", "time_raw": 9.5},
        {**base, "report_id": 3, "revision": 0, "date_raw": None, "time_raw": 25.0},
    ]
    reports = report_rows(spark, rows)
    clean = ingest.clean_incidents(reports).collect()
    assert [(r.incident_id, r.occurred_at, r.offence_code) for r in clean] == [
        (1, dt.datetime(2024, 1, 3, 9, 50), "7 24 ")]
    q = {r.report_id: r for r in ingest.quarantined_reports(reports).collect()}
    assert set(q) == {2, 3}
    assert q[2].revision == 1 and q[2].bad_date and not q[2].bad_time
    assert q[3].bad_date and q[3].time_over_24 and q[3].bad_time is False
    tally = {r.measure: r.n for r in ingest.rejection_tally(reports).collect()}
    assert tally == {"rows_read": 6, "reports": 3, "accepted": 1, "rejected": 2, "bad_date": 2,
                     "bad_time": 0, "time_over_24": 1, "superseded_rows": 3}


def _seven_incidents(spark):
    days = [(1, 1), (1, 1), (1, 2), (1, 6), (2, 2), (2, 7), (3, 8)]
    return clean_rows(spark, [(i, ts(2024, 1, d, 10), "7", loc, 1, "TK-1") for i, (loc, d) in enumerate(days)])


def test_location_risk_known_answer(spark):
    got = {r.location_id: r for r in risk.location_risk(_seven_incidents(spark)).collect()}
    want = {1: (1, 4, 1, 1.5, 2.380476, 0.8, 7.0, 1.0), 2: (0, 2, 1, 3.5, 3.535534, 0.4, 2.8, 0.16),
            3: (0, 1, 0, 0.0, None, 0.2, 2.0, 0.0)}
    for loc, (hot, n, wc, avg_day, std, per_day, score, norm) in want.items():
        r = got[loc]
        assert (r.is_hotspot, r.incident_count, r.weekend_count) == (hot, n, wc)
        assert r.avg_day == pytest.approx(avg_day)
        assert (r.day_std is None) if std is None else r.day_std == pytest.approx(std, abs=1e-6)
        assert r.incidents_per_day == pytest.approx(per_day)
        assert r.risk_score == pytest.approx(score)
        assert r.normalized_risk == pytest.approx(norm)
    thr = risk.hotspot_threshold(_seven_incidents(spark)).collect()[0]
    assert (thr.threshold, thr.n_locations, thr.n_hotspots) == (pytest.approx(3.2), 3, 1)


def test_single_location_has_null_normalised_risk(spark):
    one = _seven_incidents(spark).where("location_id = 1")
    assert risk.location_risk(one).collect()[0].normalized_risk is None


def test_gap_filling(spark):
    clean = clean_rows(spark, [(1, ts(2024, 1, 1), "1", 1, 1, None), (2, ts(2024, 1, 1), "2", 1, 1, None),
                               (3, ts(2024, 1, 4), "3", 1, 1, None)])
    got = [r.incident_count for r in series.daily_counts(clean).orderBy("date").collect()]
    assert got == [2, 0, 0, 1]


def test_calendar_and_week_end(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),)], "d date")
    r = df.select(F.year("d"), F.weekofyear("d"), F.weekday("d"), F.date_format("d", "EEEE"),
                  F.date_add("d", F.lit(6) - F.weekday("d"))).collect()[0]
    assert tuple(r) == (2023, 52, 6, "Sunday", dt.date(2023, 1, 1))


def _daily(spark, counts, start=dt.date(2024, 1, 1), key=None):
    return spark.createDataFrame([(key, start + dt.timedelta(days=i), c) for i, c in enumerate(counts)],
                                 "location_id int, date date, incident_count bigint")


def test_decomposition_known_answer(spark):
    s = [1, 3, 1, 0, 0, -1, -4]
    daily = _daily(spark, [10 + i + s[i % 7] for i in range(21)])
    parts = series.decompose(daily).orderBy("date").collect()
    for i, r in enumerate(parts):
        if 3 <= i <= 17:
            assert r.trend == pytest.approx(10 + i)
            assert r.residual == pytest.approx(0, abs=1e-9)
        else:
            assert r.trend is None and r.residual is None
        assert r.seasonal == pytest.approx(s[i % 7])
    summary = series.decomposition_summary(series.decompose(daily)).collect()[0]
    assert summary.trend_slope == pytest.approx(1.0)
    assert (summary.peak_day, summary.trough_day) == ("Tuesday", "Sunday")
    assert series.decompose(_daily(spark, list(range(13)))).count() == 0


def test_asof_lags(spark):
    history = _daily(spark, list(range(1, 21)))
    want = {dt.date(2024, 1, 1): (0, 0, 0), dt.date(2024, 1, 10): (9, 3, 0), dt.date(2024, 1, 21): (20, 14, 7),
            dt.date(2024, 1, 22): (20, 15, 8), dt.date(2024, 2, 3): (20, 20, 20)}
    short = {dt.date(2024, 1, 10): (9, 0, 0)}
    dates = spark.createDataFrame([(1, None, d) for d in want], "request_id long, location_id int, date date")
    for days, expect in [(None, want), (14, {**want, **short})]:
        got = {r.date: (r.count_lag_1, r.count_lag_7, r.count_lag_14)
               for r in forecast.asof_lags(dates, history, history_days=days).collect()}
        assert got == {d: tuple(float(x) for x in v) for d, v in expect.items()}


def test_chronological_split_sizes(spark):
    feats = forecast.unscaled_features(_daily(spark, [1] * 104))
    sizes = {r.split: r["count"] for r in feats.groupBy("split").count().collect()}
    assert sizes == {"train": 62, "validation": 13, "test": 15}


def test_scaler_uses_population_deviation_and_unit_scale(spark):
    rows = [(None, "train", float(v), 2023) for v in (1, 2, 3)] + [(None, "test", 2.0, 2024)]
    df = spark.createDataFrame(rows, "location_id int, split string, x double, year int")
    for f in forecast.FEATURES:
        if f != "year":
            df = df.withColumn(f, F.col("x"))
    stats = forecast.scaler_statistics(df)
    scaled = forecast.apply_scaler(df, stats).orderBy("split", "count_lag_1").collect()
    assert [round(r.count_lag_1, 6) for r in scaled if r.split == "train"] == [-1.224745, 0.0, 1.224745]
    assert [r.year for r in scaled if r.split == "test"] == [1.0]


def test_label_dictionary_orders_numbers_numerically_and_codes_as_text(spark):
    clean = clean_rows(spark, [(i, ts(2024, 1, 1), code, loc, 1, None)
                               for i, (code, loc) in enumerate([("1", 1), ("2", 2), ("10", 10),
                                                                ("7 24 ", 2), ("7 24", 1)])])
    d = classify.label_dictionary(clean)
    got = {t: [r.label for r in d.where(F.col("target") == t).orderBy("label_index").collect()]
           for t in ("location", "offence")}
    assert got == {"location": ["1", "2", "10"], "offence": ["1", "10", "2", "7 24", "7 24 "]}


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1, e, 0.0) for e in (0.0, 5.0, -6.0, 1.0)], "g int, predicted double, actual double")
    r = metrics.regression_metrics(df, ["g"]).collect()[0]
    assert (r.mse, r.mae, r.within_5_pct) == (15.5, 3.0, 75.0)


def test_classification_report_example(spark):
    pairs = spark.createDataFrame([("a", "a"), ("a", "c"), ("b", "b"), ("b", "b")], "true_label string, predicted_label string")
    pairs = pairs.groupBy("true_label", "predicted_label").agg(F.count("*").alias("n"))
    rep = {r.label: r for r in metrics.classification_report(pairs).collect()}
    assert rep["a"].f1 == pytest.approx(2 / 3) and rep["b"].f1 == 1.0 and rep["c"].f1 == 0.0
    assert rep["c"].support == 0
    assert rep["__accuracy__"].f1 == 0.75 and rep["__accuracy__"].precision is None
    assert rep["__macro__"].f1 == pytest.approx(5 / 9)
    assert rep["__weighted__"].f1 == pytest.approx(5 / 6)
    grid = metrics.confusion_matrix(pairs)
    assert grid.count() == 9 and grid.agg(F.sum("n")).collect()[0][0] == 4


def test_rule_outlook(spark):
    f = spark.createDataFrame([(dt.date(2024, 1, 1), 20.0), (dt.date(2024, 1, 2), 20.0), (dt.date(2024, 1, 6), 20.0)],
                              "date date, predicted_count double")
    got = [(r.day_risk, r.risk_score) for r in outlook.rule_outlook(f).orderBy("date").collect()]
    assert got == [("LOW", 1.0), ("HIGH", 2.0), ("MEDIUM", pytest.approx(1.4))]


def test_hotspot_query_validation(spark):
    # Made-up query rows covering each failure kind.
    rows = [(1, "1", "5", "13", None), (2, " 2 ", "6", "0", "0"), (3, None, "1", "8", None),
            (4, "car", "1", "8", None), (5, "3", "7", "24", "yes"), (6, "3", "1", "08:00", None)]
    q = spark.createDataFrame(rows, "query_id long, vehicle_type string, day_of_week string, hour string, is_weekend string")
    got = {r.query_id: tuple(r)[1:] for r in classify.validate_hotspot_queries(q).collect()}
    assert got == {1: (1, 5, 13, 1, None), 2: (2, 6, 0, 0, None), 3: (None, None, None, None, "missing:vehicle_type"),
                   4: (None, None, None, None, "not_integer:vehicle_type"), 5: (3, 7, 24, 1, None),
                   6: (None, None, None, None, "not_integer:hour")}


def test_split_is_a_pure_function_of_the_id(spark):
    ids = spark.range(2000).withColumnRenamed("id", "incident_id")
    a = {r.incident_id: r.split for r in classify.random_split(ids).collect()}
    b = {r.incident_id: r.split for r in classify.random_split(ids.repartition(7)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.15 < share < 0.25
