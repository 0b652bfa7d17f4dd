"""Forecasting jobs: feature table, scaler, request dates, as-of lags, models, serving."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.operators import forecast as ops
from roadsight.operators import arrivals, metrics, series
from roadsight.operators.common import cut_lineage
from roadsight.operators.series import KEY, join_on_key
from roadsight.plans.classify import _materialize
from roadsight.plans.ingest import COUNT_COLUMNS, PARSED_REPORTS_SQL, load_clean
from roadsight.plans.series import DAILY_SERIES_SQL, daily_series
from roadsight.session import shared_dir
from roadsight.sources.files import write_json, write_parquet
from roadsight.sources.registry import ModelRegistry, registry_for
from roadsight.sources.tables import read_offence_reports, read_table

GBT_ITERATIONS, GBT_DEPTH, GBT_STEP, SEED = 100, 4, 0.1, 42
# Early stopping: go on while a round improves validation error by more than this share.
GBT_VALIDATION_TOL = 1e-4

UNSCALED_FEATURES_SQL = DAILY_SERIES_SQL + """
, f AS (
    SELECT location_id, date, incident_count,
           lag(incident_count, 1) OVER w::DOUBLE AS count_lag_1,
           lag(incident_count, 7) OVER w::DOUBLE AS count_lag_7,
           lag(incident_count, 14) OVER w::DOUBLE AS count_lag_14,
           year(date) AS year, month(date) AS month, day(date) AS day, isodow(date) - 1 AS day_of_week,
           dayofyear(date) AS day_of_year, weekofyear(date) AS week_of_year,
           row_number() OVER w - 15 AS idx, count(*) OVER (PARTITION BY location_id) - 14 AS n
    FROM daily WINDOW w AS (PARTITION BY location_id ORDER BY date)
), feats AS (
    SELECT * EXCLUDE (idx, n),
           CASE WHEN idx < floor(n * 0.70::DOUBLE) THEN 'train'
                WHEN idx < floor(n * 0.70::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'validation'
                ELSE 'test' END AS split
    FROM f WHERE idx >= 0
)
"""

FORECAST_SCALER_STATISTICS_SQL = UNSCALED_FEATURES_SQL + """
, long AS (
    UNPIVOT (SELECT * FROM feats WHERE split = 'train')
    ON count_lag_1, count_lag_7, count_lag_14, CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month,
       CAST(day AS DOUBLE) AS day, CAST(day_of_week AS DOUBLE) AS day_of_week,
       CAST(day_of_year AS DOUBLE) AS day_of_year, CAST(week_of_year AS DOUBLE) AS week_of_year
    INTO NAME feature VALUE x
)
SELECT location_id, feature, avg(x) AS mean,
       CASE WHEN stddev_pop(x) = 0 OR stddev_pop(x) IS NULL THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM long GROUP BY location_id, feature
"""

BUILD_FORECAST_FEATURES_SQL = FORECAST_SCALER_STATISTICS_SQL.replace(
    "SELECT location_id, feature, avg(x) AS mean,", ", stats AS (SELECT location_id, feature, avg(x) AS mean,"
).replace("FROM long GROUP BY location_id, feature", "FROM long GROUP BY location_id, feature)") + """
, s AS (
    SELECT f.location_id, s.feature, coalesce(s.mean, n.mean) AS mean, coalesce(s.scale, n.scale) AS scale
    FROM (SELECT DISTINCT location_id FROM feats) f
    CROSS JOIN (SELECT DISTINCT feature FROM stats) x
    LEFT JOIN stats s ON s.location_id IS NOT DISTINCT FROM f.location_id AND s.feature = x.feature
    LEFT JOIN stats n ON n.location_id IS NULL AND n.feature = x.feature
), p AS (
    SELECT location_id, """ + ", ".join(
        f"max(mean) FILTER (WHERE feature = '{f}') AS {f}_m, max(scale) FILTER (WHERE feature = '{f}') AS {f}_s"
        for f in ops.FEATURES) + """
    FROM s GROUP BY location_id
)
SELECT f.location_id, f.date, f.split,
       (f.count_lag_1 - p.count_lag_1_m) / p.count_lag_1_s AS count_lag_1,
       (f.count_lag_7 - p.count_lag_7_m) / p.count_lag_7_s AS count_lag_7,
       (f.count_lag_14 - p.count_lag_14_m) / p.count_lag_14_s AS count_lag_14,
       (f.year - p.year_m) / p.year_s AS year, (f.month - p.month_m) / p.month_s AS month,
       (f.day - p.day_m) / p.day_s AS day, (f.day_of_week - p.day_of_week_m) / p.day_of_week_s AS day_of_week,
       (f.day_of_year - p.day_of_year_m) / p.day_of_year_s AS day_of_year,
       (f.week_of_year - p.week_of_year_m) / p.week_of_year_s AS week_of_year,
       f.incident_count
FROM feats f JOIN p ON f.location_id IS NOT DISTINCT FROM p.location_id
"""

HOLDOUT_ERROR_METRICS_SQL = UNSCALED_FEATURES_SQL + """
, t AS (SELECT location_id, count_lag_7 - incident_count AS e FROM feats WHERE split = 'test'),
s AS (
    SELECT CASE WHEN location_id IS NULL THEN 'network' ELSE 'location' END AS scope, location_id, e FROM t
    UNION ALL SELECT 'all', NULL, e FROM t
)
SELECT scope, location_id, count(*) AS n, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       100 * avg(CASE WHEN abs(e) <= 5 THEN 1.0 ELSE 0.0 END) AS within_5_pct
FROM s GROUP BY scope, location_id
"""

# Every forecast counts the reports that had arrived by then, one by one.
FORECAST_HISTORY_COMPLETENESS_SQL = """
WITH latest AS (
    SELECT * FROM offence_reports QUALIFY row_number() OVER (PARTITION BY report_id, revision) = 1
)""" + PARSED_REPORTS_SQL + """
, versions AS (
    SELECT report_id, revision, received_at, location_id, d,
           offence_code IS NOT NULL AND NOT (bad_date OR bad_time OR time_over_24) AS counts
    FROM flagged
), asked AS (SELECT row_number() OVER () AS n, * FROM issued_forecasts),
known AS (
    SELECT a.n, a.location_id AS place, a.issued_at::DATE AS day, v.*, v.received_at <= a.issued_at AS arrived
    FROM asked a JOIN versions v ON true
), decided AS (
    SELECT n, count(*) FILTER (WHERE arrived) AS known_then, count(*) FILTER (WHERE NOT arrived) AS known_now FROM (
        SELECT n, place, day, location_id, d, counts, true AS arrived FROM known WHERE arrived
        QUALIFY row_number() OVER (PARTITION BY n, report_id ORDER BY revision DESC) = 1
        UNION ALL
        SELECT n, place, day, location_id, d, counts, false FROM known
        QUALIFY row_number() OVER (PARTITION BY n, report_id ORDER BY revision DESC) = 1)
    WHERE counts AND d BETWEEN day - 14 AND day - 1 AND (place IS NULL OR place = location_id)
    GROUP BY n
)
SELECT forecast_id, location_id, issued_at, coalesce(known_then, 0) AS known_then, coalesce(known_now, 0) AS known_now,
       CASE WHEN known_now > 0 THEN known_then / known_now END AS completeness
FROM asked LEFT JOIN decided USING (n)
"""

FORECAST_REQUEST_DATES_SQL = r"""
WITH r AS (
    SELECT request_id, location_id,
           CASE WHEN regexp_full_match(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS s,
           CASE WHEN regexp_full_match(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS e
    FROM forecast_requests
)
SELECT request_id, location_id, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS date, NULL AS error
FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
UNION ALL
SELECT request_id, location_id, NULL, CASE WHEN s IS NULL OR e IS NULL THEN 'invalid_date' ELSE 'reversed_range' END
FROM r WHERE s IS NULL OR e IS NULL OR s > e
"""

ASOF_LAG_FEATURES_SQL = DAILY_SERIES_SQL.replace("WITH latest AS", "WITH latest AS", 1) + r"""
, r AS (
    SELECT request_id, location_id,
           CASE WHEN regexp_full_match(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS s,
           CASE WHEN regexp_full_match(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS e
    FROM forecast_requests
), d AS (
    SELECT request_id, location_id, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS date
    FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
)
SELECT d.request_id, d.date, d.location_id,
       coalesce((SELECT h.incident_count FROM daily h WHERE h.location_id IS NOT DISTINCT FROM d.location_id
                 AND h.date <= d.date - 1 ORDER BY h.date DESC LIMIT 1), 0)::DOUBLE AS count_lag_1,
       coalesce((SELECT h.incident_count FROM daily h WHERE h.location_id IS NOT DISTINCT FROM d.location_id
                 AND h.date <= d.date - 7 ORDER BY h.date DESC LIMIT 1), 0)::DOUBLE AS count_lag_7,
       coalesce((SELECT h.incident_count FROM daily h WHERE h.location_id IS NOT DISTINCT FROM d.location_id
                 AND h.date <= d.date - 14 ORDER BY h.date DESC LIMIT 1), 0)::DOUBLE AS count_lag_14,
       year(d.date) AS year, month(d.date) AS month, day(d.date) AS day, isodow(d.date) - 1 AS day_of_week,
       dayofyear(d.date) AS day_of_year, weekofyear(d.date) AS week_of_year
FROM d
"""

ISSUED_FORECAST_ACCURACY_SQL = DAILY_SERIES_SQL + """
, latest_f AS (
    SELECT * FROM issued_forecasts
    QUALIFY row_number() OVER (PARTITION BY target_date, location_id ORDER BY issued_at DESC, forecast_id DESC) = 1
), counts_ AS (
    SELECT location_id, occurred_at::DATE AS date, count(offence_code) AS n FROM rows_ GROUP BY ALL
), j AS (
    SELECT f.model_version, CASE WHEN f.location_id IS NULL THEN 'network' ELSE 'location' END AS scope,
           greatest(0, f.predicted_count) - coalesce(c.n, 0) AS e
    FROM latest_f f LEFT JOIN counts_ c
      ON f.location_id IS NOT DISTINCT FROM c.location_id AND f.target_date = c.date
    WHERE f.predicted_count IS NOT NULL
)
SELECT model_version, scope, count(*) AS n, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       100 * avg(CASE WHEN abs(e) <= 5 THEN 1.0 ELSE 0.0 END) AS within_5_pct, avg(e) AS bias
FROM j GROUP BY model_version, scope
"""


def forecast_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(unscaled features, scaler statistics, scaled features) for every series."""
    unscaled = _materialize(spark, ops.unscaled_features(daily_series(spark, tables_dir)), "forecast_unscaled")
    stats = _materialize(spark, ops.scaler_statistics(unscaled), "forecast_scaler")
    scaled = ops.apply_scaler(unscaled, stats)
    return unscaled, stats, scaled


def build_forecast_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scaled daily feature table; also writes it by split, the scaler and the feature list."""
    out_dir = out_dir or shared_dir(spark, "forecast_features")
    _, stats, scaled = forecast_tables(spark, tables_dir)
    table = scaled.select(KEY, "date", "split", *[F.col(f).cast("double") for f in ops.FEATURES],
                          "incident_count")
    write_parquet(table, f"{out_dir}/features", partition_by=["split"])
    write_parquet(stats, f"{out_dir}/scaler_statistics")
    write_json(spark.createDataFrame([(i, f) for i, f in enumerate(ops.FEATURES)],
                                     "position int, feature string").coalesce(1), f"{out_dir}/feature_names")
    return spark.read.parquet(f"{out_dir}/features").select(
        KEY, "date", "split", *ops.FEATURES, "incident_count")


def forecast_scaler_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    unscaled = ops.unscaled_features(daily_series(spark, tables_dir))
    return ops.scaler_statistics(unscaled)


def _gbt_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=ops.FEATURES, outputCol="forecast_features"),
        GBTRegressor(featuresCol="forecast_features", labelCol="label", predictionCol="forecast_z",
                     maxIter=GBT_ITERATIONS, maxDepth=GBT_DEPTH, stepSize=GBT_STEP, seed=SEED,
                     validationIndicatorCol="is_validation", validationTol=GBT_VALIDATION_TOL,
                     maxMemoryInMB=128)])


def fit_forecaster(spark: SparkSession, tables_dir: str, registry: ModelRegistry | None = None):
    """Fit the pooled forecaster; save it with its scaler, feature list and loss log."""
    registry = registry or registry_for(spark, tables_dir)
    _, stats, scaled = forecast_tables(spark, tables_dir)
    data = _materialize(spark, ops.standardized_target(scaled)
                        .withColumn("is_validation", F.col("split") == "validation"), "forecast_training")
    model = _gbt_pipeline().fit(data.where(F.col("split").isin("train", "validation")))
    gbt = model.stages[-1]
    assembled = model.stages[0].transform(data)
    train_loss = gbt.evaluateEachIteration(assembled.where(F.col("split") == "train"), "squared")
    val_loss = gbt.evaluateEachIteration(assembled.where(F.col("split") == "validation"), "squared")
    losses = spark.createDataFrame([(i + 1, float(a), float(b)) for i, (a, b) in enumerate(zip(train_loss, val_loss))],
                                   "round int, train_loss double, validation_loss double")
    registry.save_model("forecaster", model, {"features": ops.FEATURES, "target": "count scaled by lag-1 statistics"})
    registry.save_table("forecaster_scaler", stats)
    registry.save_table("forecaster_losses", losses)
    return model, stats, data


def forecaster(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    registry = registry_for(spark, tables_dir)
    if registry.has("forecaster") and registry.has("forecaster_scaler"):
        return registry.load("forecaster"), registry.load("forecaster_scaler")
    model, stats, _ = fit_forecaster(spark, tables_dir, registry)
    return model, stats


def _predict_counts(model: PipelineModel, scaled: DataFrame) -> DataFrame:
    return model.transform(scaled).withColumn("predicted", ops.unscale_prediction(F.col("forecast_z")))


def train_daily_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: error of the pooled forecaster and of each series' training mean."""
    model, stats, data = fit_forecaster(spark, tables_dir)
    pred = _predict_counts(model, data).withColumn("actual", F.col("incident_count").cast("double"))
    train_mean = (data.where(F.col("split") == "train").groupBy(KEY)
                  .agg(F.avg("incident_count").alias("_mean")))
    pred = join_on_key(pred, train_mean, [], "left")
    err = metrics.regression_metrics(pred, ["split"])
    base = pred.groupBy("split").agg(
        F.sqrt(F.avg((F.col("_mean") - F.col("actual")) ** 2)).alias("baseline_rmse"))
    return err.join(base, "split").select("split", "n", "mse", "rmse", "mae", "baseline_rmse")


def fit_series_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One small network per series, fitted in parallel; weights and loss histories saved."""
    registry = registry_for(spark, tables_dir)
    _, stats, scaled = forecast_tables(spark, tables_dir)
    nets = _materialize(spark, ops.fit_series_networks(scaled), "series_networks")
    registry.save_table("series_networks", nets)
    registry.save_table("series_networks_scaler", stats)
    return nets


def forecaster_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted on every series' test days (true lags, no clamp)."""
    model, _ = forecaster(spark, tables_dir)
    _, _, scaled = forecast_tables(spark, tables_dir)
    test = scaled.where(F.col("split") == "test")
    pred = _predict_counts(model, test)
    return pred.select(KEY, "date", F.col("incident_count").alias("actual"), "predicted",
                       (F.col("predicted") - F.col("incident_count")).alias("error"))


def forecast_request_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.request_dates(read_table(spark, tables_dir, "forecast_requests"))


def _request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    dates = ops.request_dates(read_table(spark, tables_dir, "forecast_requests")).where(
        F.col("date").isNotNull()).drop("error")
    return ops.dated_features(dates, cut_lineage(daily_series(spark, tables_dir)))


def asof_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _request_features(spark, tables_dir).select(
        "request_id", "date", KEY, *[f"count_lag_{k}" for k in ops.LAGS], *ops.CALENDAR)


def score_dates(model: PipelineModel, stats: DataFrame, features: DataFrame) -> DataFrame:
    """Non-negative forecasts for rows carrying the nine unscaled features."""
    scaled = ops.apply_scaler(features, stats)
    return _predict_counts(model, scaled).withColumn(
        "predicted_count", F.greatest(F.lit(0.0), F.coalesce(F.col("predicted"), F.lit(0.0))))


def serve_forecast_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A non-negative forecast for every date of every valid request."""
    model, stats = forecaster(spark, tables_dir)
    asked = ops.request_dates(read_table(spark, tables_dir, "forecast_requests")).where("date IS NOT NULL")
    # Many requests ask for the same day: each series and day is scored once.
    features = ops.dated_features(asked.select(KEY, "date").distinct(), cut_lineage(daily_series(spark, tables_dir)))
    scored = score_dates(model, stats, features).select(KEY, "date", "predicted_count")
    return join_on_key(asked, scored, ["date"]).select("request_id", "date", KEY, "predicted_count")


def holdout_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal-naive (lag 7) errors on test days: network, each site, and all pooled."""
    unscaled = ops.unscaled_features(daily_series(spark, tables_dir)).where(F.col("split") == "test")
    rows = unscaled.select(KEY, F.col("count_lag_7").alias("predicted"),
                           F.col("incident_count").cast("double").alias("actual"))
    scoped = rows.select(
        F.when(F.col(KEY).isNull(), "network").otherwise("location").alias("scope"), KEY,
        "predicted", "actual").unionByName(
        rows.select(F.lit("all").alias("scope"), F.lit(None).cast("int").alias(KEY), "predicted", "actual"))
    return metrics.regression_metrics(scoped, ["scope", KEY]).select(
        "scope", KEY, "n", "mse", "rmse", "mae", "within_5_pct")


def latest_issued(issued: DataFrame) -> DataFrame:
    """The last forecast served per (target_date, location), ties to the larger id."""
    best = issued.groupBy("target_date", KEY).agg(
        F.max(F.struct("issued_at", "forecast_id", "predicted_count", "model_version")).alias("f"))
    return best.select("target_date", KEY, "f.forecast_id", "f.predicted_count", "f.model_version")


def issued_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served forecasts against actual counts per model version and scope."""
    issued = latest_issued(read_table(spark, tables_dir, "issued_forecasts")).where(
        F.col("predicted_count").isNotNull())
    rows = series.series_rows(load_clean(spark, tables_dir, COUNT_COLUMNS))
    actual = rows.groupBy(KEY, F.to_date("occurred_at").alias("target_date")).agg(
        F.count("offence_code").alias("_n"))
    joined = join_on_key(issued, actual, ["target_date"], "left")
    scored = joined.select(
        "model_version", F.when(F.col(KEY).isNull(), "network").otherwise("location").alias("scope"),
        F.greatest(F.lit(0.0), F.col("predicted_count")).alias("predicted"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("actual"))
    return metrics.regression_metrics(scored, ["model_version", "scope"]).select(
        "model_version", "scope", "n", "mse", "rmse", "mae", "within_5_pct", "bias")


def series_network_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted test-day counts of the per-series networks.

    The same rows as :func:`forecaster_backtest`, so the two model families can
    be compared directly; the networks are loaded from the registry (fitted
    when none are saved).
    """
    registry = registry_for(spark, tables_dir)
    _, stats, scaled = forecast_tables(spark, tables_dir)
    nets = registry.load("series_networks") if registry.has("series_networks") else \
        fit_series_networks(spark, tables_dir)
    pred = ops.network_predictions(scaled.where(F.col("split") == "test"), nets)
    return pred.select(KEY, "date", F.col("incident_count").alias("actual"), "predicted",
                       (F.col("predicted") - F.col("incident_count")).alias("error"))


def forecaster_loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation loss per boosting round of the saved forecaster."""
    registry = registry_for(spark, tables_dir)
    if not registry.has("forecaster_losses"):
        fit_forecaster(spark, tables_dir, registry)
    return registry.load("forecaster_losses")


def train_linear_forecasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ridge regression per series on its scaled features, with its errors; saved with the scaler statistics."""
    registry = registry_for(spark, tables_dir)
    _, stats, scaled = forecast_tables(spark, tables_dir)
    registry.save_table("linear_forecasters", ops.fit_linear_forecasters(scaled))
    registry.save_table("linear_forecasters_scaler", stats)
    return registry.load("linear_forecasters")


def choose_series_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation and test errors of four forecaster families per series; the best on validation days is chosen.

    The choice is saved as ``series_forecaster_choice`` for serving.
    """
    registry = registry_for(spark, tables_dir)
    unscaled, _, scaled = forecast_tables(spark, tables_dir)
    linear = registry.load("linear_forecasters") if registry.has("linear_forecasters") else \
        train_linear_forecasters(spark, tables_dir)
    networks = registry.load("series_networks") if registry.has("series_networks") else \
        fit_series_networks(spark, tables_dir)
    model, _ = forecaster(spark, tables_dir)
    held_out = scaled.where("split != 'train'")
    splits = unscaled.select(KEY, "date", "split")
    by_network = join_on_key(ops.network_predictions(held_out, networks), splits, ["date"], "inner")
    columns = [KEY, "split", "incident_count", "predicted"]
    predicted = {
        "seasonal_naive": unscaled.where("split != 'train'").withColumn("predicted", F.col("count_lag_7")),
        "linear": ops.linear_predictions(held_out, linear),
        "pooled": _predict_counts(model, held_out),
        "network": by_network,
    }
    rows = None
    for family, table in predicted.items():
        part = table.select(F.lit(family).alias("family"), *columns)
        rows = part if rows is None else rows.union(part)
    trained = unscaled.where("split = 'train'").select(KEY).distinct()
    choice = ops.choose_family(join_on_key(rows, trained, [], "inner"))
    registry.save_table("series_forecaster_choice", choice)
    return registry.load("series_forecaster_choice")


def forecast_history_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every served forecast, how much of the two weeks of reports behind it had arrived by then."""
    issued = read_table(spark, tables_dir, "issued_forecasts").select("forecast_id", KEY, "issued_at")
    events = cut_lineage(arrivals.count_events(read_offence_reports(spark, tables_dir)))
    return arrivals.history_known(issued, events)
