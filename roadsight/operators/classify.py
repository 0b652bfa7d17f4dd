"""Classifiers: test split, label dictionary, random forests, scoring and stand-ins.

Models are MLlib pipelines, so fitting is distributed over the feature table.
What reaches the driver is bounded model metadata only: class label lists,
feature importances and per-iteration losses.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.functions.calendar import calendar_columns, weekend_flag
from roadsight.functions.clock import iso_date
from roadsight.functions.text import integer_from_text, is_integer_text

SEED = 42
# Test rows: first 8 hex digits of md5("<seed>:<id>") below this value (about 20%).
TEST_CUTOFF_HEX = "33333333"

HOTSPOT_FEATURES = ["vehicle_type", "year", "month", "day_of_week", "hour", "is_weekend"]
TARGET_FEATURES = ["month", "day", "day_of_week", "hour", "is_weekend"]
# Prediction targets and the clean-table column each one learns.
TARGETS = {"location": "location_id", "vehicle_type": "vehicle_type", "offence": "offence_code"}
NUMERIC_TARGETS = {"location", "vehicle_type"}


def is_test_row(id_col: Column, seed: int = SEED) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") < int(TEST_CUTOFF_HEX, 16)


def random_split(df: DataFrame, id_col: str = "incident_id", seed: int = SEED) -> DataFrame:
    """Adds ``split`` ('train'/'test'): a hash of seed and id, the same on any partitioning."""
    return df.withColumn("split", F.when(is_test_row(F.col(id_col), seed), "test").otherwise("train"))


def labelled_rows(clean: DataFrame) -> DataFrame:
    """Clean incidents usable by all three target classifiers (all targets non-null)."""
    cond = F.lit(True)
    for col in TARGETS.values():
        cond = cond & F.col(col).isNotNull()
    return clean.where(cond)


def label_dictionary(clean: DataFrame) -> DataFrame:
    """(target, label_index, label): each target's classes in sorted order.

    Integers sort numerically (2 before 10), offence codes as text in binary order.
    """
    rows = labelled_rows(clean)
    return numbered_labels(rows.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(c).cast("string").alias("label")) for t, c in TARGETS.items()])).alias("r")).select("r.*").distinct())


def numbered_labels(classes: DataFrame) -> DataFrame:
    """Number the distinct ``target, label`` rows of each target, as in :func:`label_dictionary`."""
    num = F.when(F.col("target").isin(*NUMERIC_TARGETS), F.col("label")).cast("double")
    w = Window.partitionBy("target").orderBy(num.asc_nulls_last(), F.col("label").asc())
    return classes.select("target", (F.row_number().over(w) - 1).cast("int").alias("label_index"), "label")


def hotspot_features(labelled: DataFrame) -> DataFrame:
    """The hotspot classifier's rows from incidents carrying ``is_hotspot``."""
    ts = F.col("occurred_at")
    cal = calendar_columns(ts)
    return labelled.select("incident_id", "vehicle_type", cal["year"].alias("year"),
                           cal["month"].alias("month"), cal["day_of_week"].alias("day_of_week"),
                           cal["hour"].alias("hour"),
                           weekend_flag(F.weekday(ts)).alias("is_weekend"), "is_hotspot")


def target_features(clean: DataFrame) -> DataFrame:
    ts = F.col("occurred_at")
    cal = calendar_columns(ts)
    return labelled_rows(clean).select(
        "incident_id", *[cal[c].alias(c) for c in ["month", "day", "day_of_week", "hour"]],
        weekend_flag(F.weekday(ts)).alias("is_weekend"),
        *[F.col(c).cast("string").alias(f"{t}_label") for t, c in TARGETS.items()])


@dataclass
class ForestSpec:
    num_trees: int = 100
    max_depth: int = 10
    subset: str = "2"
    # Least share of the training rows in a leaf.
    leaf_share: float = 0.0
    seed: int = SEED
    # Per-task histogram buffer; bounded so many concurrent tasks fit in an executor.
    max_memory_mb: int = 128


def forest_pipeline(features: list[str], label_col: str, labels: list[str], spec: ForestSpec,
                    prefix: str) -> Pipeline:
    """Indexer (our label order, >100 classes safe) -> assembler -> random forest."""
    indexer = StringIndexerModel.from_labels(labels, inputCol=label_col, outputCol=f"{prefix}_index",
                                             handleInvalid="error")
    assembler = VectorAssembler(inputCols=features, outputCol=f"{prefix}_features")
    forest = RandomForestClassifier(
        featuresCol=f"{prefix}_features", labelCol=f"{prefix}_index", numTrees=spec.num_trees,
        maxDepth=spec.max_depth, featureSubsetStrategy=spec.subset, seed=spec.seed,
        weightCol="n_rows", minWeightFractionPerNode=spec.leaf_share, maxMemoryInMB=spec.max_memory_mb,
        predictionCol=f"{prefix}_prediction",
        probabilityCol=f"{prefix}_probability", rawPredictionCol=f"{prefix}_raw")
    return Pipeline(stages=[indexer, assembler, forest])


# Fewest training rows in a leaf: class shares in it are then known to about 2.5 points.
LEAF_ROWS = 400
# A small training table still allows this many leaves, and a large one no more than that.
LEAST_LEAVES, MOST_LEAVES = 20, 400


def leaf_rows(n: int) -> int:
    """The fewest of ``n`` training rows in a leaf."""
    return max(1, min(LEAF_ROWS, n // LEAST_LEAVES), n // MOST_LEAVES)


def fit_forest(train: DataFrame, features: list[str], label_col: str, labels: list[str],
               spec: ForestSpec, prefix: str) -> tuple[PipelineModel, int]:
    """Fit the forest; returns it and the fewest training rows of a leaf.

    Equal rows are grouped first and weighted by their number. Time features
    take few values, so the forest reads a bounded table, and has a bounded
    number of leaves, however many incidents there are.
    """
    groups = train.groupBy(*features, label_col).agg(F.count(F.lit(1)).cast("double").alias("n_rows")).persist()
    try:
        n = int(groups.agg(F.sum("n_rows")).first()[0] or 0)
        leaf = leaf_rows(n)
        sized = replace(spec, leaf_share=min(0.49, leaf / max(n, 1)))
        return forest_pipeline(features, label_col, labels, sized, prefix).fit(groups), leaf
    finally:
        groups.unpersist()


def model_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def importances(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    vec = model.stages[-1].featureImportances
    return [(f, float(vec[i])) for i, f in enumerate(features)]


def decoded_prediction(model: PipelineModel, prefix: str) -> Column:
    labels = F.array(*[F.lit(x) for x in model_labels(model)])
    idx = F.col(f"{prefix}_prediction").cast("int")
    return F.coalesce(F.element_at(labels, idx + 1), idx.cast("string"))


def top_classes(model: PipelineModel, prefix: str, k: int = 3) -> Column:
    """The k likeliest labels with probabilities, descending, ties to the smaller index."""
    labels = F.array(*[F.lit(x) for x in model_labels(model)])
    probs = vector_to_array(F.col(f"{prefix}_probability"))
    pairs = F.transform(probs, lambda p, i: F.struct((-p).alias("neg"), i.alias("i")))
    best = F.slice(F.sort_array(pairs), 1, k)
    return F.transform(best, lambda x: F.struct(
        F.coalesce(F.element_at(labels, x["i"] + 1), x["i"].cast("string")).alias("label"),
        (-x["neg"]).alias("probability")))


def validate_hotspot_queries(queries: DataFrame) -> DataFrame:
    """Required integer fields checked in order; a bad row gets an error, not a failure."""
    fields = ["vehicle_type", "day_of_week", "hour"]
    error = F.lit(None).cast("string")
    for f in reversed(fields):
        c = F.col(f)
        error = (F.when(c.isNull(), F.lit(f"missing:{f}"))
                 .when(~is_integer_text(c), F.lit(f"not_integer:{f}"))
                 .otherwise(error))
    ok = error.isNull()
    dow = integer_from_text(F.col("day_of_week"))
    weekend = F.coalesce(integer_from_text(F.col("is_weekend")), weekend_flag(dow))
    return queries.select(
        "query_id",
        *[F.when(ok, integer_from_text(F.col(f))).alias(f) for f in fields],
        F.when(ok, weekend).cast("int").alias("is_weekend"),
        error.alias("error"))


def resolve_scenarios(scenarios: DataFrame, as_of: str = "2025-01-01 12:00:00") -> DataFrame:
    """Complete time scenarios: a valid date fixes month/day/weekday; gaps come from ``as_of``."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    d = iso_date(F.col("scenario_date"))
    valid = d.isNotNull()
    month = F.when(valid, F.month(d)).otherwise(F.coalesce("month", F.month(as_of_ts)))
    day = F.when(valid, F.dayofmonth(d)).otherwise(F.coalesce("day", F.dayofmonth(as_of_ts)))
    dow = F.when(valid, F.weekday(d)).otherwise(F.coalesce("day_of_week", F.weekday(as_of_ts)))
    return scenarios.select(
        "scenario_id", month.cast("int").alias("month"), day.cast("int").alias("day"),
        dow.cast("int").alias("day_of_week"),
        F.coalesce("hour", F.hour(as_of_ts)).cast("int").alias("hour"),
        F.coalesce(F.col("is_weekend"), weekend_flag(dow)).cast("int").alias("is_weekend"),
        (F.col("scenario_date").isNotNull() & ~valid).alias("date_error"))


def hourly_mode_predictor(train: DataFrame, label: str = "offence_code") -> tuple[DataFrame, Column]:
    """Per hour, the most common label among training rows (ties: smallest), plus the overall mode."""
    per_hour = train.groupBy(F.hour("occurred_at").alias("hour")).agg(
        F.mode(label, True).alias("hour_mode"))
    overall = train.agg(F.mode(label, True)).scalar()
    return per_hour, overall


def apply_hourly_mode(rows: DataFrame, per_hour: DataFrame, overall: Column) -> DataFrame:
    """Predicted label for each row; the per-hour table has at most 24 rows."""
    return (rows.withColumn("hour", F.hour("occurred_at"))
            .join(F.broadcast(per_hour), "hour", "left")
            .withColumn("predicted_label", F.coalesce(F.col("hour_mode"), overall))
            .drop("hour_mode"))


def align_features(df: DataFrame, names: list[str]) -> DataFrame:
    """Select ``names`` in training order; a feature the input lacks is added as 0."""
    return df.select(*[F.col(n) if n in df.columns else F.lit(0).alias(n) for n in names])


def one_hot(df: DataFrame, column: str, levels: list, drop_first: bool = True) -> DataFrame:
    """0/1 indicator columns ``<column>_<level>`` for fitted ``levels`` (the first dropped).

    ``levels`` come from the training data (a bounded list of categories).
    """
    kept = levels[1:] if drop_first else levels
    return df.select("*", *[(F.col(column) == F.lit(v)).cast("int").alias(f"{column}_{v}") for v in kept])
