"""Model tests on planted signal, plus the network's gradient check."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadsight.operators import classify, forecast
from roadsight.operators.forecast import FEATURES, _gradients, _init
from roadsight.operators.series import KEY


def test_forest_finds_planted_hour_signal(spark):
    rows = (spark.range(6000).withColumnRenamed("id", "incident_id")
            .withColumn("hour", (F.col("incident_id") * 7 % 24).cast("int"))
            .withColumn("month", (F.col("incident_id") % 12 + 1).cast("int"))
            .withColumn("day", (F.col("incident_id") % 28 + 1).cast("int"))
            .withColumn("day_of_week", (F.col("incident_id") % 7).cast("int"))
            .withColumn("is_weekend", (F.col("day_of_week") >= 5).cast("int"))
            .withColumn("target_label", F.when(F.col("hour") < 8, "a").when(F.col("hour") < 16, "b")
                        .otherwise("c")))
    rows = classify.random_split(rows).repartition(4)
    spec = classify.ForestSpec(num_trees=20, max_depth=5)
    model, leaf = classify.fit_forest(rows.where("split = 'train'"), classify.TARGET_FEATURES,
                                      "target_label", ["a", "b", "c"], spec, "target")
    test = model.transform(rows.where("split = 'test'"))
    acc = test.agg(F.avg((classify.decoded_prediction(model, "target") == F.col("target_label"))
                         .cast("double"))).collect()[0][0]
    assert acc > 0.9 and leaf < 3000
    imp = dict(classify.importances(model, classify.TARGET_FEATURES))
    assert max(imp, key=imp.get) == "hour"
    assert sum(imp.values()) == pytest.approx(1.0)
    top = test.select(classify.top_classes(model, "target").alias("t")).collect()
    assert all(sum(x.probability for x in r.t) <= 1 + 1e-9 for r in top)


def test_forest_without_signal_stays_near_the_majority(spark):
    rows = (spark.range(4000).withColumnRenamed("id", "incident_id")
            .withColumn("hour", (F.rand(1) * 24).cast("int"))
            .withColumn("month", (F.rand(2) * 12 + 1).cast("int"))
            .withColumn("day", (F.rand(3) * 28 + 1).cast("int"))
            .withColumn("day_of_week", (F.rand(4) * 7).cast("int"))
            .withColumn("is_weekend", (F.col("day_of_week") >= 5).cast("int"))
            .withColumn("target_label", F.when(F.rand(5) < 0.4, "a").when(F.rand(6) < 0.5, "b").otherwise("c")))
    rows = classify.random_split(rows).repartition(4)
    spec = classify.ForestSpec(num_trees=20, max_depth=8)
    model, _ = classify.fit_forest(rows.where("split = 'train'"), classify.TARGET_FEATURES,
                                            "target_label", ["a", "b", "c"], spec, "target")
    test = rows.where("split = 'test'")
    pred = model.transform(test).select(classify.decoded_prediction(model, "target").alias("p"), "target_label")
    acc = pred.agg(F.avg((F.col("p") == F.col("target_label")).cast("double"))).collect()[0][0]
    maj = test.groupBy("target_label").count().agg(F.max("count") / F.sum("count")).collect()[0][0]
    assert acc >= maj - 0.1


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = _init(rng)
    x = rng.normal(size=(5, len(FEATURES)))
    y = rng.normal(size=5)

    def loss(ps):
        from roadsight.operators.forecast import _forward
        return float(np.mean((_forward(ps, x)[2] - y) ** 2))

    grads = _gradients(params, x, y)
    for idx in [(0, (0, 0)), (2, (3, 1)), (4, (5, 0)), (5, (0,))]:
        p, pos = idx
        bumped = [q.copy() for q in params]
        bumped[p][pos] += 1e-6
        lower = [q.copy() for q in params]
        lower[p][pos] -= 1e-6
        numeric = (loss(bumped) - loss(lower)) / 2e-6
        assert grads[p][pos] == pytest.approx(numeric, rel=1e-4, abs=1e-7)


def test_network_training_takes_the_steps_of_adam():
    """One epoch of two batches, against the rule written out for each layer."""
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(40, len(FEATURES))), rng.normal(size=40)
    params = _init(np.random.default_rng(8))
    m, v = [0.0] * len(params), [0.0] * len(params)
    for step, rows in enumerate((slice(0, 32), slice(32, 40)), 1):
        for i, g in enumerate(_gradients(params, x[rows], y[rows])):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
            params[i] = params[i] - 1e-3 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    trained = forecast.train_mlp(x, y, x, y, seed=8, epochs=1)[0]
    assert np.allclose(trained, np.concatenate([p.ravel() for p in params]), rtol=0, atol=1e-12)


def _planted_series(spark, n_series=20, days=400):
    rows = []
    for s in range(n_series):
        level = 5 + 3 * s
        for i in range(days):
            d = dt.date(2022, 1, 3) + dt.timedelta(days=i)
            rows.append((s, d, int(level + (level * 0.5 if d.weekday() in (1, 4) else 0) + (i * s) % 3)))
    return spark.createDataFrame(rows, "location_id int, date date, incident_count bigint")


def test_series_networks_beat_the_training_mean(spark):
    feats = forecast.unscaled_features(_planted_series(spark, n_series=4, days=300))
    scaled = forecast.apply_scaler(feats, forecast.scaler_statistics(feats))
    nets = forecast.fit_series_networks(scaled)
    rows = nets.collect()
    assert len(rows) == 4 and all(r.best_epoch >= 1 and len(r.weights) > 0 for r in rows)
    pred = forecast.network_predictions(scaled.where("split = 'test'"), nets)
    mean = feats.where("split = 'train'").groupBy(KEY).agg(F.avg("incident_count").alias("m"))
    j = pred.join(mean, KEY)
    rmse, base = j.agg(F.sqrt(F.avg((F.col("predicted") - F.col("incident_count")) ** 2)),
                       F.sqrt(F.avg((F.col("m") - F.col("incident_count")) ** 2))).collect()[0]
    assert rmse < base


def test_pooled_forecaster_beats_the_training_mean(spark):
    from roadsight.plans.forecast import _gbt_pipeline, _predict_counts
    feats = forecast.unscaled_features(_planted_series(spark))
    scaled = forecast.standardized_target(forecast.apply_scaler(feats, forecast.scaler_statistics(feats)))
    data = scaled.withColumn("is_validation", F.col("split") == "validation").repartition(4)
    model = _gbt_pipeline().fit(data.where(F.col("split") != "test"))
    test = _predict_counts(model, data.where("split = 'test'"))
    mean = feats.where("split = 'train'").groupBy(KEY).agg(F.avg("incident_count").alias("m"))
    j = test.join(mean, KEY)
    rmse, base = j.agg(F.sqrt(F.avg((F.col("predicted") - F.col("incident_count")) ** 2)),
                       F.sqrt(F.avg((F.col("m") - F.col("incident_count")) ** 2))).collect()[0]
    assert rmse < base


def test_hotspot_probability_is_one_when_every_row_is_a_hotspot(spark):
    rows = (spark.range(3000).withColumnRenamed("id", "incident_id")
            .withColumn("vehicle_type", (F.col("incident_id") % 10 + 1).cast("int"))
            .withColumn("year", F.lit(2023)).withColumn("month", (F.col("incident_id") % 12 + 1).cast("int"))
            .withColumn("day_of_week", (F.col("incident_id") % 7).cast("int"))
            .withColumn("hour", (F.col("incident_id") % 24).cast("int"))
            .withColumn("is_weekend", (F.col("day_of_week") >= 5).cast("int"))
            .withColumn("hotspot_label", F.lit("1")))
    spec = classify.ForestSpec(num_trees=10, max_depth=5)
    model, _ = classify.fit_forest(rows, classify.HOTSPOT_FEATURES, "hotspot_label", ["0", "1"],
                                            spec, "hotspot")
    from pyspark.ml.functions import vector_to_array
    p = model.transform(rows.drop("hotspot_label")).select(vector_to_array("hotspot_probability")[1].alias("p"))
    assert p.agg(F.min("p")).collect()[0][0] == 1.0
