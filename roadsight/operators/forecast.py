"""Daily forecasting: features, per-series scaling, as-of lags, models and scoring.

Series follow :mod:`roadsight.operators.series` (null ``location_id`` = the
network).  Every window is partitioned by the series key and runs over daily
aggregates only.

The pooled forecaster learns all series at once.  Features are standardised
per series, so the model also learns a standardised target: the count scaled
with the series' own lag-1 statistics, turned back into a count on output.
That keeps a quiet site and the whole network on one scale.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsight.functions.clock import iso_date
from roadsight.operators.series import KEY, join_on_key

LAGS = (1, 7, 14)
CALENDAR = ["year", "month", "day", "day_of_week", "day_of_year", "week_of_year"]
FEATURES = [f"count_lag_{k}" for k in LAGS] + CALENDAR
TRAIN_SHARE, VALIDATION_SHARE = 0.70, 0.15


def calendar_of(d: Column) -> dict[str, Column]:
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d),
            "day_of_week": F.weekday(d), "day_of_year": F.dayofyear(d), "week_of_year": F.weekofyear(d)}


def unscaled_features(daily: DataFrame) -> DataFrame:
    """Lags, calendar parts and the chronological split of each dense daily series."""
    by_key = Window.partitionBy(KEY)
    ordered = by_key.orderBy("date")
    max_lag = max(LAGS)
    y = F.col("incident_count")
    staged = daily.select(
        KEY, "date", "incident_count",
        *[F.lag(y, k).over(ordered).cast("double").alias(f"count_lag_{k}") for k in LAGS],
        *[c.alias(n) for n, c in calendar_of(F.col("date")).items()],
        (F.row_number().over(ordered) - max_lag - 1).alias("_idx"),
        (F.count(F.lit(1)).over(by_key) - max_lag).alias("_n"))
    kept = staged.where(F.col("_idx") >= 0)
    n_train = F.floor(F.col("_n") * F.lit(TRAIN_SHARE))
    n_val = F.floor(F.col("_n") * F.lit(VALIDATION_SHARE))
    split = (F.when(F.col("_idx") < n_train, "train")
             .when(F.col("_idx") < n_train + n_val, "validation").otherwise("test"))
    return kept.withColumn("split", split).drop("_idx", "_n")


def scaler_statistics(features: DataFrame) -> DataFrame:
    """(location_id, feature, mean, scale) from train rows; scale 1 where the deviation is 0."""
    train = features.where(F.col("split") == "train")
    wide = train.groupBy(KEY).agg(*[
        F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("std")).alias(f) for f in FEATURES])
    long = wide.select(KEY, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}.mean").alias("mean"), F.col(f"{f}.std").alias("std"))
        for f in FEATURES])).alias("s")).select(KEY, "s.*")
    return long.select(KEY, "feature", "mean",
                       F.when(F.col("std").isNull() | (F.col("std") == 0), 1.0)
                       .otherwise(F.col("std")).alias("scale"))


def _wide_stats(stats: DataFrame) -> DataFrame:
    return stats.groupBy(KEY).agg(*[
        F.max(F.when(F.col("feature") == f, F.struct("mean", "scale"))).alias(f"_s_{f}")
        for f in FEATURES])


def apply_scaler(features: DataFrame, stats: DataFrame) -> DataFrame:
    """Standardise the nine features with the series' statistics.

    A series without its own statistics (no training rows, or a site never
    seen in training) uses the network's for its features.  Its target is not
    measured on the network's scale: its level is the mean of its own lagged
    counts, around which nothing is known to vary.  The statistics table has
    one row per series, so the join is small on one side.
    """
    wide = _wide_stats(stats)
    found = wide.where(F.col(KEY).isNull()).select(*[f"_s_{f}" for f in FEATURES]).limit(1).collect()
    network = found[0] if found else {f"_s_{f}": None for f in FEATURES}
    level = sum((F.coalesce(F.col(f"count_lag_{k}").cast("double"), F.lit(0.0)) for k in LAGS), F.lit(0.0)) / len(LAGS)
    joined = join_on_key(features, wide, [], "left")
    out = joined.withColumns({"_target_mean": F.coalesce(F.col("_s_count_lag_1.mean"), level),
                              "_target_scale": F.coalesce(F.col("_s_count_lag_1.scale"), F.lit(0.0))})
    for f in FEATURES:
        own = F.col(f"_s_{f}")
        fallback = network[f"_s_{f}"]
        mean = F.coalesce(own.getField("mean"), F.lit(fallback.mean if fallback else None).cast("double"))
        scale = F.coalesce(own.getField("scale"), F.lit(fallback.scale if fallback else None).cast("double"))
        out = out.withColumn(f, (F.col(f).cast("double") - mean) / scale)
    return out.drop(*[f"_s_{f}" for f in FEATURES])


def standardized_target(df: DataFrame) -> DataFrame:
    """The count on the scale of the series' lag-1 feature, for series that have one (for the pooled model)."""
    return df.where(F.col("_target_scale") > 0).withColumn(
        "label", (F.col("incident_count") - F.col("_target_mean")) / F.col("_target_scale"))


def unscale_prediction(pred: Column) -> Column:
    return F.col("_target_mean") + F.col("_target_scale") * pred


def request_dates(requests: DataFrame) -> DataFrame:
    """Valid requests expanded to one row per date (both ends); invalid ones get an error row."""
    start, end = iso_date(F.col("start_date")), iso_date(F.col("end_date"))
    error = (F.when(start.isNull() | end.isNull(), "invalid_date")
             .when(start > end, "reversed_range"))
    staged = requests.select("request_id", "location_id", start.alias("_s"), end.alias("_e"),
                             error.alias("error"))
    return staged.select("request_id", "location_id",
                         F.explode(F.when(F.col("error").isNull(), F.sequence("_s", "_e"))
                                   .otherwise(F.array(F.lit(None).cast("date")))).alias("date"),
                         "error")


def asof_lags(dates: DataFrame, history: DataFrame, lags=LAGS, history_days: int | None = None) -> DataFrame:
    """Backward as-of lags: the count on the latest history date <= date - k, else 0.

    History is dense from each series' first to last day, so the as-of row is
    simply ``least(date - k, last_date)``: an equi-join, never a range join.
    With ``history_days`` only the last n days of history are searched.
    """
    bounds = history.groupBy(KEY).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    if history_days:
        bounds = bounds.withColumn("_first", F.greatest("_first", F.date_sub("_last", history_days - 1)))
    req = join_on_key(dates, bounds, [], "left")
    hist = history.select(KEY, F.col("date").alias("_t"), F.col("incident_count").alias("_c"))
    out = req
    for k in lags:
        target = F.least(F.date_sub("date", k), F.col("_last"))
        out = out.withColumn("_t", F.when(target >= F.col("_first"), target))
        out = join_on_key(out, hist, ["_t"], "left").withColumn(
            f"count_lag_{k}", F.coalesce(F.col("_c"), F.lit(0)).cast("double")).drop("_c", "_t")
    return out.drop("_first", "_last")


def dated_features(dates: DataFrame, history: DataFrame) -> DataFrame:
    """The nine unscaled features of (series, date) rows, as known from the stored ``history``."""
    return asof_lags(dates, history).withColumns(calendar_of(F.col("date")))


# ---- per-series linear models ----

LINEAR_SCHEMA = T.StructType([
    T.StructField(KEY, T.IntegerType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    *[T.StructField(f, T.DoubleType()) for f in FEATURES],
    T.StructField("validation_rmse", T.DoubleType()),
    T.StructField("test_rmse", T.DoubleType()),
])


def fit_linear_group(days: pd.DataFrame) -> pd.DataFrame:
    """One series' days in, its coefficients and errors out; no row without training days.

    Minimises squared errors plus squared coefficients (the intercept is free).
    """
    train = days[days["split"] == "train"]
    if train.empty:
        return pd.DataFrame(columns=LINEAR_SCHEMA.fieldNames())
    x, y = train[FEATURES].to_numpy(float), train["incident_count"].to_numpy(float)
    centre = x.mean(axis=0)
    apart = np.where(np.ptp(x, axis=0) > 0, x - centre, 0.0)
    weights = np.linalg.solve(apart.T @ apart + np.eye(len(FEATURES)), apart.T @ (y - y.mean()))
    intercept = y.mean() - centre @ weights
    key = train[KEY].iloc[0]
    row = {KEY: None if pd.isna(key) else int(key), "n_train": len(train), "intercept": intercept, **dict(zip(FEATURES, weights))}
    for split in ("validation", "test"):
        part = days[days["split"] == split]
        errors = part[FEATURES].to_numpy(float) @ weights + intercept - part["incident_count"].to_numpy(float)
        row[f"{split}_rmse"] = float(np.sqrt(np.mean(errors ** 2))) if len(part) else None
    return pd.DataFrame([row])


def fit_linear_forecasters(scaled: DataFrame) -> DataFrame:
    """Fit all series in parallel; a task holds the days of one series."""
    return scaled.select(KEY, "date", "split", "incident_count", *FEATURES).groupBy(KEY).applyInPandas(fit_linear_group, LINEAR_SCHEMA)


def linear_predictions(scaled: DataFrame, models: DataFrame) -> DataFrame:
    """``predicted`` of every row by its series' linear model."""
    weights = models.select(KEY, "intercept", *[F.col(f).alias(f"_w_{f}") for f in FEATURES])
    joined = join_on_key(scaled, weights, [], "inner")
    return joined.withColumn("predicted", sum((F.col(f) * F.col(f"_w_{f}") for f in FEATURES), F.col("intercept")))


def choose_family(predictions: DataFrame) -> DataFrame:
    """Errors per series and family; ``chosen`` marks the lowest validation error, ties alphabetically.

    Series without validation rows are left out.
    """
    squared = F.pow(F.col("predicted") - F.col("incident_count"), 2)
    errors = predictions.groupBy(KEY, "family").agg(
        *[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in ("validation", "test")],
        *[F.sqrt(F.avg(F.when(F.col("split") == s, squared))).alias(f"{s}_rmse") for s in ("validation", "test")])
    best = Window.partitionBy(KEY).orderBy(F.round("validation_rmse", 9).asc_nulls_last(), "family")
    return errors.where("n_validation > 0").withColumn("chosen", F.row_number().over(best) == 1)


# ---- per-series neural networks (many-models job) ----

NETWORK_SCHEMA = T.StructType([
    T.StructField(KEY, T.IntegerType()),
    T.StructField("n_train", T.IntegerType()),
    T.StructField("n_validation", T.IntegerType()),
    T.StructField("epochs_run", T.IntegerType()),
    T.StructField("best_epoch", T.IntegerType()),
    T.StructField("best_validation_loss", T.DoubleType()),
    T.StructField("train_loss", T.ArrayType(T.DoubleType())),
    T.StructField("validation_loss", T.ArrayType(T.DoubleType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])

LAYERS = (len(FEATURES), 64, 32, 1)


def _init(rng: np.random.Generator) -> list[np.ndarray]:
    params = []
    for fan_in, fan_out in zip(LAYERS[:-1], LAYERS[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        params.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)))
        params.append(rng.uniform(-bound, bound, size=(fan_out,)))
    return params


def _forward(params, x):
    w1, b1, w2, b2, w3, b3 = params
    h1 = np.maximum(x @ w1 + b1, 0.0)
    h2 = np.maximum(h1 @ w2 + b2, 0.0)
    return h1, h2, (h2 @ w3 + b3)[:, 0]


def mlp_predict(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return _forward(unflatten(weights), x)[2]


def unflatten(flat: np.ndarray) -> list[np.ndarray]:
    params, pos = [], 0
    for fan_in, fan_out in zip(LAYERS[:-1], LAYERS[1:]):
        params.append(flat[pos:pos + fan_in * fan_out].reshape(fan_in, fan_out))
        pos += fan_in * fan_out
        params.append(flat[pos:pos + fan_out])
        pos += fan_out
    return params


def _gradients(params, x, y):
    w1, b1, w2, b2, w3, b3 = params
    h1, h2, out = _forward(params, x)
    g_out = (2.0 / len(y)) * (out - y)[:, None]
    g_w3, g_b3 = h2.T @ g_out, g_out.sum(axis=0)
    g_h2 = (g_out @ w3.T) * (h2 > 0)
    g_w2, g_b2 = h1.T @ g_h2, g_h2.sum(axis=0)
    g_h1 = (g_h2 @ w2.T) * (h1 > 0)
    g_w1, g_b1 = x.T @ g_h1, g_h1.sum(axis=0)
    return [g_w1, g_b1, g_w2, g_b2, g_w3, g_b3]


def train_mlp(x_tr, y_tr, x_val, y_val, seed: int, epochs: int = 100, patience: int = 10,
              batch: int = 32, lr: float = 1e-3):
    """Adam on unshuffled mini-batches; early stop on validation loss; best weights kept."""
    rng = np.random.default_rng(seed)
    # All weights lie in one array, so that a step updates them together; ``params`` are views of it.
    flat = np.concatenate([p.ravel() for p in _init(rng)])
    params = unflatten(flat)
    m, v, change, spread = (np.zeros_like(flat) for _ in range(4))
    b1, b2, eps, step = 0.9, 0.999, 1e-8, 0
    best, best_epoch, best_loss, waited = flat.copy(), 0, np.inf, 0
    train_hist, val_hist = [], []
    for epoch in range(1, epochs + 1):
        for start in range(0, len(y_tr), batch):
            xb, yb = x_tr[start:start + batch], y_tr[start:start + batch]
            g = np.concatenate([p.ravel() for p in _gradients(params, xb, yb)])
            step += 1
            m *= b1
            m += np.multiply(g, 1 - b1, out=change)
            v *= b2
            v += np.multiply(np.multiply(g, 1 - b2, out=change), g, out=change)
            np.sqrt(np.divide(v, 1 - b2 ** step, out=spread), out=spread)
            spread += eps
            np.multiply(np.divide(m, 1 - b1 ** step, out=change), lr, out=change)
            flat -= np.divide(change, spread, out=change)
        train_hist.append(float(np.mean((_forward(params, x_tr)[2] - y_tr) ** 2)))
        val_loss = float(np.mean((_forward(params, x_val)[2] - y_val) ** 2)) if len(y_val) else train_hist[-1]
        val_hist.append(val_loss)
        if val_loss < best_loss:
            best, best_epoch, best_loss, waited = flat.copy(), epoch, val_loss, 0
        else:
            waited += 1
            if waited >= patience:
                break
    return best, best_epoch, best_loss, train_hist, val_hist


def series_seed(key) -> int:
    """A stable per-series seed (the same on every worker and run)."""
    return zlib.crc32(str(key).encode()) & 0x7FFFFFFF


def fit_network_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas body: one series' train and validation rows in, one model row out."""
    pdf = pdf.sort_values("date")
    key = pdf[KEY].iloc[0]
    key = None if pd.isna(key) else int(key)
    tr = pdf[pdf["split"] == "train"]
    va = pdf[pdf["split"] == "validation"]
    x_tr = tr[FEATURES].to_numpy(dtype=float)
    y_tr = tr["label"].to_numpy(dtype=float)
    x_va = va[FEATURES].to_numpy(dtype=float)
    y_va = va["label"].to_numpy(dtype=float)
    if len(y_tr) == 0:
        return pd.DataFrame([{KEY: key, "n_train": 0, "n_validation": len(y_va), "epochs_run": 0,
                              "best_epoch": 0, "best_validation_loss": None, "train_loss": [],
                              "validation_loss": [], "weights": []}])
    flat, best_epoch, best_loss, th, vh = train_mlp(x_tr, y_tr, x_va, y_va, series_seed(key))
    return pd.DataFrame([{KEY: key, "n_train": len(y_tr), "n_validation": len(y_va),
                          "epochs_run": len(th), "best_epoch": best_epoch,
                          "best_validation_loss": float(best_loss), "train_loss": th,
                          "validation_loss": vh, "weights": flat.tolist()}])


def fit_series_networks(scaled: DataFrame) -> DataFrame:
    """One 9-64-32-1 network per series, trained in parallel across series.

    ``scaled`` comes from :func:`apply_scaler`.  Each network learns the count
    standardised with its series' lag-1 statistics (losses are on that scale);
    :func:`network_predictions` turns outputs back into counts.
    """
    rows = standardized_target(scaled).where(F.col("split").isin("train", "validation")).select(
        KEY, "date", "split", "label", *FEATURES)
    return rows.groupBy(KEY).applyInPandas(fit_network_group, NETWORK_SCHEMA)


def network_predictions(scaled: DataFrame, networks: DataFrame) -> DataFrame:
    """Predict each row with its own series' network.

    Rows and weights are co-grouped by series, so each task receives one
    series' days and its weights once (never a copy of the weights per row).
    """
    rows = scaled.select(KEY, "date", "incident_count", "_target_mean", "_target_scale", *FEATURES)
    schema = T.StructType([rows.schema[KEY], rows.schema["date"], rows.schema["incident_count"],
                           T.StructField("predicted", T.DoubleType())])

    def predict(pdf: pd.DataFrame, nets: pd.DataFrame) -> pd.DataFrame:
        out = pdf[[KEY, "date", "incident_count"]].copy()
        if pdf.empty:
            return out.assign(predicted=pd.Series(dtype=float))
        weights = nets["weights"].iloc[0] if len(nets) else None
        if weights is None or len(weights) == 0:
            out["predicted"] = np.nan
        else:
            z = mlp_predict(np.asarray(weights, dtype=float), pdf[FEATURES].to_numpy(dtype=float))
            out["predicted"] = pdf["_target_mean"].to_numpy() + pdf["_target_scale"].to_numpy() * z
        return out

    return (rows.groupBy(KEY).cogroup(networks.select(KEY, "weights").groupBy(KEY))
            .applyInPandas(predict, schema))
