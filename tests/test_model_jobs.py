"""The model jobs on the regular tables: every model uses its features, and answers differ."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from roadsight.operators.forecast import FEATURES
from roadsight.plans import classify, forecast, outlook
from roadsight.sources.registry import registry_for
from tests.conftest import data_dir


def test_classifiers_learn_and_answer_differently(spark):
    tables = data_dir("sf0.01")
    for row in classify.train_target_classifiers(spark, tables).collect():
        assert row.accuracy >= row.majority_accuracy - 0.03, row
    test = classify.train_hotspot_classifier(spark, tables).where("split = 'test'").first()
    assert test.accuracy >= test.majority_accuracy
    sums = classify.feature_importance_report(spark, tables).groupBy("model").agg(F.sum("importance").alias("s")).collect()
    assert len(sums) == 4 and all(abs(r.s - 1) < 1e-9 for r in sums)
    assert classify.score_hotspot_queries(spark, tables).select("probability").distinct().count() > 50
    assert classify.predict_time_scenarios(spark, tables).select("location_top3").distinct().count() > 50


def test_saved_models_answer_like_the_fitted_ones(spark):
    rows = {r.name: r for r in classify.save_and_reload_models(spark, data_dir("sf0.001")).collect()}
    assert {"hotspot", "location", "vehicle_type", "offence", "hourly_load", "forecaster", "label_dictionary"} <= set(rows)
    assert all(r.rows_checked > 0 and r.mismatches == 0 for r in rows.values())


def test_target_report_adds_up(spark):
    """Supports of the classes add up to the test rows, and the accuracy is the share of right answers."""
    report = classify.target_classifier_report(spark, data_dir("sf0.001")).collect()
    for target in ("location", "vehicle_type", "offence"):
        own = {r.label: r for r in report if r.target == target}
        classes = [r for label, r in own.items() if not label.startswith("__")]
        total = own["__accuracy__"]
        assert total.support == sum(r.support for r in classes)
        assert total.f1 == pytest.approx(sum(r.recall * r.support for r in classes) / total.support)


def test_hourly_load_beats_the_series_mean(spark):
    for size in ("sf0.01", "sf0.1"):
        curve = classify.hourly_load_curve(spark, data_dir(size)).cache()
        means = curve.groupBy("location_id").agg(F.avg("actual").alias("mean")).toDF("key", "mean")
        errors = curve.join(means, curve["location_id"].eqNullSafe(means["key"])).agg(
            F.avg(F.pow(F.col("actual") - F.col("predicted"), 2)).alias("model"),
            F.avg(F.pow(F.col("actual") - F.col("mean"), 2)).alias("mean")).first()
        assert errors.model < errors.mean
        site, network = (curve.where(c).agg(F.sum("predicted")).first()[0] for c in ("location_id = 4", "location_id is null"))
        assert site < network / 2


def test_sites_without_statistics_get_site_sized_forecasts(spark):
    tables = data_dir("sf0.01")
    _, stats = forecast.forecaster(spark, tables)
    known = stats.where("location_id is not null").select("location_id").distinct()
    served = forecast.serve_forecast_requests(spark, tables).where("location_id is not null")
    new = served.join(known, "location_id", "left_anti")
    assert served.where("predicted_count is null or predicted_count < 0").count() == 0
    assert (new.agg(F.max("predicted_count")).first()[0] or 0) < 5


def test_registry_key_follows_the_input_files(spark, tmp_path):
    table = tmp_path / "offence_reports.parquet"
    spark.range(5).write.parquet(str(table))
    first = registry_for(spark, str(tmp_path)).root
    assert registry_for(spark, str(tmp_path)).root == first
    spark.range(50).write.mode("overwrite").parquet(str(table))
    assert registry_for(spark, str(tmp_path)).root != first


def test_hours_to_watch_follow_the_importances(spark):
    row = classify.hours_from_importances(spark, data_dir("sf0.01")).first()
    weights = row.hour_importances
    assert sorted(weights) == list(range(24)) and min(weights.values()) >= 0 and 0 < sum(weights.values()) <= 1
    assert row.top_hours == classify.hours_to_watch(weights)
    assert classify.hours_to_watch({h: 0.0 for h in range(24)}) == [8, 12, 17]
    assert classify.hours_to_watch({0: 0.1, 1: 0.3, 2: 0.1, 3: 0.0}) == [1, 0, 2]


def test_linear_forecasters_solve_their_equations(spark):
    tables = data_dir("sf0.001")
    fitted = {r.location_id: r for r in forecast.train_linear_forecasters(spark, tables).collect()}
    days = forecast.build_forecast_features(spark, tables).toPandas()
    train = days[(days["split"] == "train") & days["location_id"].isna()]
    row = fitted[None]
    weights = np.array([row[f] for f in FEATURES])
    x, y = train[FEATURES].to_numpy(float), train["incident_count"].to_numpy(float)
    # At the minimum, the gradient of the penalised squared error is zero.
    assert np.allclose(x.T @ (x @ weights + row.intercept - y) + weights, 0, atol=1e-6)
    assert row.intercept == pytest.approx(y.mean()) and row.n_train == len(train)


def test_every_series_chooses_one_forecaster(spark):
    tables = data_dir("sf0.001")
    rows = forecast.choose_series_forecaster(spark, tables).toPandas()
    linear = forecast.train_linear_forecasters(spark, tables).toPandas().set_index("location_id")
    for site, group in rows.groupby("location_id", dropna=False):
        assert len(group) == 4 and group["chosen"].sum() == 1
        best = group.sort_values(["validation_rmse", "family"]).iloc[0]
        assert group[group["chosen"]]["validation_rmse"].iloc[0] == pytest.approx(best["validation_rmse"], abs=1e-8)
        own = group[group["family"] == "linear"]["validation_rmse"].iloc[0]
        assert own == pytest.approx(linear.loc[[site], "validation_rmse"].iloc[0])


def test_patrol_plan_lists_every_site_daily_as_requests_are_served(spark):
    tables = data_dir("sf0.01")
    plan = outlook.site_patrol_plan(spark, tables).toPandas()
    assert plan["date"].nunique() == 7 and len(plan) == 7 * plan["location_id"].nunique()
    for _, day in plan.sort_values("priority").groupby("date"):
        assert list(day["priority"]) == list(range(1, len(day) + 1)) and day["predicted_count"].is_monotonic_decreasing
    served = forecast.serve_forecast_requests(spark, tables).toPandas()
    both = plan.merge(served, on=["date", "location_id"])
    assert len(both) and np.allclose(both["predicted_count_x"], both["predicted_count_y"])
