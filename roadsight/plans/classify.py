"""Classifier jobs: split, dictionary, hotspot and target forests, scoring, reports.

Training jobs always fit and then save to the model registry of their input
folder; scoring jobs load the latest saved model by name and fit one only when
none is saved yet.  Feature tables are written once before fitting, which cuts
their lineage so several fits (and lost executors) never recompute ingest.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.operators import classify as ops
from roadsight.operators import joint_forest, metrics, risk, series
from roadsight.operators.common import cut_lineage, one_row
from roadsight.operators.profile import modal_values, summary_statistics
from roadsight.plans.ingest import COUNT_COLUMNS, load_clean
from roadsight.plans.sites import CLEAN_CTE_SQL
from roadsight.session import shared_dir
from roadsight.sources.files import read_json, write_json
from roadsight.sources.registry import ModelRegistry, registry_for
from roadsight.sources.tables import read_table

HOTSPOT_SPEC = ops.ForestSpec(num_trees=100, max_depth=30, subset="2")  # 30: the deepest MLlib allows
TARGET_SPEC = ops.ForestSpec(num_trees=100, max_depth=10, subset="2")
HOURLY_TREES, HOURLY_DEPTH = 50, 5
FALLBACK_HOURS = [8, 12, 17]

RANDOM_TEST_SPLIT_SQL = CLEAN_CTE_SQL + """
SELECT incident_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(incident_id AS VARCHAR)), 1, 8))::BIGINT < 858993459
            THEN 'test' ELSE 'train' END AS split
FROM clean
"""

TARGET_LABEL_DICTIONARY_SQL = CLEAN_CTE_SQL + """
, rows_ AS (SELECT * FROM clean WHERE location_id IS NOT NULL AND vehicle_type IS NOT NULL
            AND offence_code IS NOT NULL),
long AS (
    SELECT DISTINCT 'location' AS target, CAST(location_id AS VARCHAR) AS label, location_id::DOUBLE AS num FROM rows_
    UNION ALL SELECT DISTINCT 'vehicle_type', CAST(vehicle_type AS VARCHAR), vehicle_type::DOUBLE FROM rows_
    UNION ALL SELECT DISTINCT 'offence', offence_code, NULL FROM rows_
)
SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY num NULLS LAST, label) - 1 AS INTEGER)
       AS label_index, label
FROM long
"""

VALIDATE_HOTSPOT_QUERIES_SQL = r"""
WITH q AS (
    SELECT query_id,
           regexp_replace(vehicle_type, '^\s+|\s+$', '', 'g') AS v,
           regexp_replace(day_of_week, '^\s+|\s+$', '', 'g') AS d,
           regexp_replace(hour, '^\s+|\s+$', '', 'g') AS h,
           regexp_replace(is_weekend, '^\s+|\s+$', '', 'g') AS w
    FROM hotspot_queries
), e AS (
    SELECT *, CASE WHEN v IS NULL THEN 'missing:vehicle_type'
                   WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'not_integer:vehicle_type'
                   WHEN d IS NULL THEN 'missing:day_of_week'
                   WHEN NOT regexp_full_match(d, '[+-]?[0-9]+') THEN 'not_integer:day_of_week'
                   WHEN h IS NULL THEN 'missing:hour'
                   WHEN NOT regexp_full_match(h, '[+-]?[0-9]+') THEN 'not_integer:hour' END AS error
    FROM q
)
SELECT query_id,
       CASE WHEN error IS NULL THEN TRY_CAST(v AS INTEGER) END AS vehicle_type,
       CASE WHEN error IS NULL THEN TRY_CAST(d AS INTEGER) END AS day_of_week,
       CASE WHEN error IS NULL THEN TRY_CAST(h AS INTEGER) END AS hour,
       CASE WHEN error IS NULL THEN coalesce(
           CASE WHEN regexp_full_match(w, '[+-]?[0-9]+') THEN TRY_CAST(w AS INTEGER) END,
           CASE WHEN TRY_CAST(d AS INTEGER) >= 5 THEN 1 ELSE 0 END) END AS is_weekend,
       error
FROM e
"""

RESOLVE_TIME_SCENARIOS_SQL = r"""
WITH s AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(scenario_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(regexp_replace(scenario_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS d
    FROM time_scenarios
)
SELECT scenario_id,
       CAST(CASE WHEN d IS NOT NULL THEN month(d) ELSE coalesce(month, 1) END AS INTEGER) AS month,
       CAST(CASE WHEN d IS NOT NULL THEN day(d) ELSE coalesce(day, 1) END AS INTEGER) AS day,
       CAST(CASE WHEN d IS NOT NULL THEN isodow(d) - 1 ELSE coalesce(day_of_week, 2) END AS INTEGER) AS day_of_week,
       CAST(coalesce(hour, 12) AS INTEGER) AS hour,
       CAST(coalesce(is_weekend, CASE WHEN (CASE WHEN d IS NOT NULL THEN isodow(d) - 1
                                                 ELSE coalesce(day_of_week, 2) END) >= 5 THEN 1 ELSE 0 END)
            AS INTEGER) AS is_weekend,
       scenario_date IS NOT NULL AND d IS NULL AS date_error
FROM s
"""

HOURLY_MODE_SQL = CLEAN_CTE_SQL + """
, lab AS (
    SELECT *, hour(occurred_at) AS hour,
           CASE WHEN ('0x' || substr(md5('42:' || CAST(incident_id AS VARCHAR)), 1, 8))::BIGINT < 858993459
                THEN 'test' ELSE 'train' END AS split
    FROM clean WHERE offence_code IS NOT NULL
), hm AS (
    SELECT hour, offence_code AS m FROM (
        SELECT hour, offence_code, row_number() OVER (PARTITION BY hour ORDER BY n DESC, offence_code) AS rk
        FROM (SELECT hour, offence_code, count(*) AS n FROM lab WHERE split = 'train' GROUP BY ALL))
    WHERE rk = 1
), overall AS (
    SELECT offence_code AS m FROM lab WHERE split = 'train' GROUP BY offence_code
    ORDER BY count(*) DESC, offence_code LIMIT 1
), pred AS (
    SELECT l.split, l.offence_code AS true_label, coalesce(hm.m, (SELECT m FROM overall)) AS predicted_label
    FROM lab l LEFT JOIN hm USING (hour)
)
"""

ACCURACY_BY_SPLIT_HOURLY_MODE_SQL = HOURLY_MODE_SQL + """
SELECT split, count(*) AS n, avg(CASE WHEN true_label = predicted_label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pred GROUP BY split
"""

CONFUSION_MATRIX_HOURLY_MODE_SQL = HOURLY_MODE_SQL + """
, t AS (SELECT * FROM pred WHERE split = 'test'),
labels AS (SELECT true_label AS l FROM t UNION SELECT predicted_label FROM t),
pairs AS (SELECT true_label, predicted_label, count(*) AS n FROM t GROUP BY ALL)
SELECT a.l AS true_label, b.l AS predicted_label, coalesce(p.n, 0) AS n
FROM labels a CROSS JOIN labels b
LEFT JOIN pairs p ON p.true_label = a.l AND p.predicted_label = b.l
"""

CLASSIFICATION_REPORT_HOURLY_MODE_SQL = HOURLY_MODE_SQL + """
, t AS (SELECT * FROM pred WHERE split = 'test'),
labels AS (SELECT true_label AS l FROM t UNION SELECT predicted_label FROM t),
c AS (
    SELECT l AS label,
           (SELECT count(*) FROM t WHERE true_label = l AND predicted_label = l) AS correct,
           (SELECT count(*) FROM t WHERE true_label = l) AS support,
           (SELECT count(*) FROM t WHERE predicted_label = l) AS predicted
    FROM labels
), m AS (
    SELECT label, support, correct,
           CASE WHEN predicted = 0 THEN 0.0 ELSE correct / predicted END AS p,
           CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS r
    FROM c
), f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM m)
SELECT label, p AS precision, r AS recall, f1, support FROM f
UNION ALL SELECT '__accuracy__', NULL, NULL, sum(correct) / sum(support), sum(support) FROM f
UNION ALL SELECT '__macro__', avg(p), avg(r), avg(f1), sum(support) FROM f
UNION ALL SELECT '__weighted__', sum(p * support) / sum(support), sum(r * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""


def _materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back (cuts lineage).

    It has as many files as the session has shuffle partitions, the setting
    that is sized to the data, so that model fitting spreads alike.
    """
    path = shared_dir(spark, job)
    df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).write.parquet(path)
    return spark.read.parquet(path)


def random_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.random_split(load_clean(spark, tables_dir).select("incident_id"))


def target_label_dictionary(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    path = f"{out_dir or shared_dir(spark, 'labels')}/label_mappings"
    write_json(ops.label_dictionary(load_clean(spark, tables_dir)).coalesce(1), path)
    return read_json(spark, path, "target string, label_index int, label string")


def hotspot_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = load_clean(spark, tables_dir)
    labelled = risk.hotspot_labels(clean, risk.location_risk(clean))
    return ops.hotspot_features(labelled)


def _hotspot_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = hotspot_feature_table(spark, tables_dir).dropna()
    feats = ops.random_split(feats).withColumn("hotspot_label", F.col("is_hotspot").cast("string"))
    return _materialize(spark, feats, "hotspot_features")


def fit_hotspot_model(spark: SparkSession, tables_dir: str, registry: ModelRegistry | None = None,
                      spec: ops.ForestSpec = HOTSPOT_SPEC) -> tuple[PipelineModel, DataFrame]:
    """Fit the hotspot forest on training rows and save it with its feature order."""
    registry = registry or registry_for(spark, tables_dir)
    rows = _hotspot_training_rows(spark, tables_dir)
    model, leaf = ops.fit_forest(rows.where(F.col("split") == "train"), ops.HOTSPOT_FEATURES,
                                          "hotspot_label", ["0", "1"], spec, "hotspot")
    imp = ops.importances(model, ops.HOTSPOT_FEATURES)
    registry.save_model("hotspot", model, {"features": ops.HOTSPOT_FEATURES, "importances": imp,
                                           "min_leaf_rows": leaf})
    return model, rows


def hotspot_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    registry = registry_for(spark, tables_dir)
    if registry.has("hotspot"):
        return registry.load("hotspot")
    return fit_hotspot_model(spark, tables_dir, registry)[0]


def _majority(df: DataFrame, group: str, label: str) -> DataFrame:
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(group).agg((F.max("_n") / F.sum("_n")).alias("majority_accuracy"))


def train_hotspot_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save, and report train/test accuracy beside the majority-class share."""
    model, rows = fit_hotspot_model(spark, tables_dir)
    pred = model.transform(rows).withColumn("predicted", F.col("hotspot_prediction").cast("int"))
    acc = metrics.accuracy_by(pred, ["split"], "is_hotspot", "predicted")
    return acc.join(_majority(rows, "split", "is_hotspot"), "split").select(
        "split", "n", "accuracy", "majority_accuracy")


def validate_hotspot_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.validate_hotspot_queries(read_table(spark, tables_dir, "hotspot_queries"))


def score_hotspot_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a hotspot for every valid query, with its band; errors passed through."""
    from roadsight.functions.bands import risk_band
    checked = ops.validate_hotspot_queries(read_table(spark, tables_dir, "hotspot_queries"))
    modes = one_row(modal_values(load_clean(spark, tables_dir, COUNT_COLUMNS)))
    valid = (checked.where(F.col("error").isNull())
             .withColumn("year", F.lit(modes.year).cast("int")).withColumn("month", F.lit(modes.month).cast("int")))
    model = hotspot_model(spark, tables_dir)
    p = vector_to_array(F.col("hotspot_probability"))[1]
    scored = model.transform(valid).select("query_id", p.alias("probability"), "error")
    scored = scored.withColumn("band", risk_band(F.col("probability")))
    invalid = checked.where(F.col("error").isNotNull()).select(
        "query_id", F.lit(None).cast("double").alias("probability"),
        F.lit(None).cast("string").alias("band"), "error")
    return scored.select("query_id", "probability", "band", "error").unionByName(invalid)


def _target_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _materialize(spark, ops.random_split(ops.target_features(load_clean(spark, tables_dir))),
                        "target_features")


def _class_counts(spark: SparkSession, rows: DataFrame, registry: ModelRegistry) -> tuple[DataFrame, DataFrame]:
    """The rows' label dictionary, which is saved, and the number of training rows by ``target, label_index, cell``."""
    labels = rows.select(F.explode(F.array(*(F.struct(F.lit(t).alias("target"), F.col(f"{t}_label").alias("label")) for t in ops.TARGETS))).alias("r"), "cell", "split")
    dictionary = _materialize(spark, ops.numbered_labels(labels.select("r.*").distinct()), "dictionary")
    registry.save_table("label_dictionary", dictionary)
    number = F.create_map(*(x for i, t in enumerate(ops.TARGETS) for x in (F.lit(t), F.lit(i))))
    counts = labels.where("split = 'train'").groupBy("r.target", "r.label", "cell").agg(F.count("*").alias("n")).join(dictionary, ["target", "label"])
    return dictionary, counts.select(number[F.col("target")].alias("target"), "label_index", "cell", "n")


def fit_target_models(spark: SparkSession, tables_dir: str, spec: ops.ForestSpec = TARGET_SPEC,
                      registry: ModelRegistry | None = None) -> tuple[dict, DataFrame, DataFrame]:
    """Fit the three target forests; save them with the label dictionary.

    A model holds its forest's three likeliest labels, ``top``, for every moment
    (``cell``) that time features tell apart; the splits are saved beside it.
    Returns (models by target, labelled feature rows, label dictionary).
    """
    registry = registry or registry_for(spark, tables_dir)
    rows = _target_rows(spark, tables_dir).withColumn("cell", joint_forest.cell())
    dictionary, counts = _class_counts(spark, rows, registry)
    leaf = ops.leaf_rows(rows.where("split = 'train'").count())
    forests = {target: joint_forest.Forest(spec.num_trees, spec.max_depth, spec.seed) for target in ops.TARGETS}
    stored = joint_forest.fit(counts, list(forests.values()), leaf)

    def answer(target: str) -> tuple[joint_forest.Forest, DataFrame, DataFrame]:
        forest = forests[target]
        own = stored.where(F.col("target") == list(ops.TARGETS).index(target)).withColumn("target", F.lit(0).cast("long"))
        found = joint_forest.answers(own, forest, top=3, contrary=True).drop("target")
        named = found.join(dictionary.where(F.col("target") == target), "label_index").groupBy("cell").agg(
            F.sort_array(F.collect_list(F.struct("rank", "label", "probability"))).alias("ranked"))
        top = F.transform("ranked", lambda x: F.struct(x["label"].alias("label"), x["probability"].alias("probability")))
        return forest, joint_forest.splits(stored, forest), cut_lineage(named.select("cell", top.alias("top")))

    with ThreadPoolExecutor(len(ops.TARGETS)) as pool:
        answered = dict(zip(ops.TARGETS, pool.map(inheritable_thread_target(spark)(answer), ops.TARGETS), strict=True))
    for target, (forest, splits, model) in answered.items():
        registry.save_table(f"{target}_splits", splits)
        registry.save_table(target, model, {"features": ops.TARGET_FEATURES, "min_leaf_rows": leaf, "importances": forest.importances()})
    return {target: model for target, (_, _, model) in answered.items()}, rows, dictionary


def target_models(spark: SparkSession, tables_dir: str) -> dict:
    registry = registry_for(spark, tables_dir)
    saved = [registry.latest(t) for t in ops.TARGETS]
    if all(entry and entry.kind == "table" for entry in saved):
        return {t: registry.load(t) for t in ops.TARGETS}
    return fit_target_models(spark, tables_dir, registry=registry)[0]


def _target_pairs(models: dict, rows: DataFrame) -> DataFrame:
    """(target, true_label, predicted_label, n) over test rows for each model."""
    parts = [rows.where("split = 'test'").groupBy("cell", F.col(f"{target}_label").alias("true_label")).agg(F.count("*").alias("n"))
             .join(model, "cell", "left").select(F.lit(target).alias("target"), "true_label", F.col("top")[0]["label"].alias("predicted_label"), "n")
             for target, model in models.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("target", "true_label", "predicted_label").agg(F.sum("n").alias("n"))


def _class_report(spark: SparkSession, tables_dir: str):
    models, rows, dictionary = fit_target_models(spark, tables_dir)
    pairs = _materialize(spark, _target_pairs(models, rows), "target_pairs")
    return metrics.classification_report(pairs, ["target"]), pairs, rows


def train_target_classifiers(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Fit the three forests and report their test quality; writes evaluation and summary reports."""
    out_dir = out_dir or shared_dir(spark, "target_classifiers")
    report, pairs, rows = _class_report(spark, tables_dir)
    write_json(report.coalesce(1), f"{out_dir}/evaluation_results")
    write_json(summary_statistics(load_clean(spark, tables_dir)).coalesce(1), f"{out_dir}/summary_statistics")
    sizes = rows.groupBy().agg(F.count_if(F.col("split") == "train").alias("n_train"),
                               F.count_if(F.col("split") == "test").alias("n_test"))
    sizes_row = one_row(sizes)
    summary = report.groupBy("target").agg(
        F.max(F.when(F.col("label") == "__accuracy__", F.col("f1"))).alias("accuracy"),
        F.max(F.when(F.col("label") == "__macro__", F.col("f1"))).alias("macro_f1"),
        F.max(F.when(F.col("label") == "__weighted__", F.col("f1"))).alias("weighted_f1"))
    majority = (pairs.groupBy("target", "true_label").agg(F.sum("n").alias("c"))
                .groupBy("target").agg((F.max("c") / F.sum("c")).alias("majority_accuracy")))
    return summary.join(majority, "target").select(
        "target", F.lit(sizes_row.n_train).cast("bigint").alias("n_train"),
        F.lit(sizes_row.n_test).cast("bigint").alias("n_test"),
        "accuracy", "macro_f1", "weighted_f1", "majority_accuracy")


def fit_joint_forest(spark: SparkSession, tables_dir: str, registry: ModelRegistry | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Fit and save one forest for site, vehicle type and offence together.

    Saved are its splits, its answer for every moment it can tell apart, and the
    label dictionary. Returns the labelled rows, the answers by ``cell`` (a
    column per target) and the fewest training rows of a leaf.
    """
    registry = registry or registry_for(spark, tables_dir)
    rows = _target_rows(spark, tables_dir).withColumn("cell", joint_forest.cell())
    dictionary, counts = _class_counts(spark, rows, registry)
    leaf = ops.leaf_rows(rows.where("split = 'train'").count())
    forest = joint_forest.Forest(TARGET_SPEC.num_trees, TARGET_SPEC.max_depth, TARGET_SPEC.seed)
    stored = joint_forest.fit(counts, forest, leaf)
    registry.save_table("joint_forest", joint_forest.splits(stored, forest), {"features": joint_forest.FEATURES, "min_leaf_rows": leaf})
    found = joint_forest.answers(stored, forest).withColumn("target", F.element_at(F.array(*map(F.lit, ops.TARGETS)), F.col("target").cast("int") + 1))
    named = found.join(dictionary, ["target", "label_index"]).groupBy("cell").pivot("target", list(ops.TARGETS)).agg(F.first("label"))
    registry.save_table("joint_forest_answers", named)
    return rows, registry.load("joint_forest_answers"), leaf


def train_joint_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the joint forest and report how often each target, and all three at once, are right on test rows."""
    rows, found, _ = fit_joint_forest(spark, tables_dir)
    labels = [f"{t}_label" for t in ops.TARGETS]
    combinations = rows.groupBy("split", "cell", *labels).agg(F.count("*").alias("n"))
    test = _materialize(spark, combinations.where("split = 'test'").join(found, "cell", "left"), "joint_test_rows")
    right = {t: F.coalesce(F.col(t) == F.col(f"{t}_label"), F.lit(False)) for t in ops.TARGETS}
    right["all"] = right["location"] & right["vehicle_type"] & right["offence"]
    truth = {t: F.col(f"{t}_label") for t in ops.TARGETS} | {"all": F.to_json(F.array(*labels))}
    long = test.select("n", F.inline(F.array(*(F.struct(F.lit(t).alias("target"), truth[t].alias("truth"), right[t].alias("right")) for t in right))))
    classes = long.groupBy("target", "truth").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("right"), F.col("n")).otherwise(0)).alias("right"))
    n_train = rows.where("split = 'train'").count()
    return classes.groupBy("target").agg(
        F.lit(n_train).cast("bigint").alias("n_train"), F.sum("n").alias("n_test"), (F.sum("right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_accuracy"))


def target_classifier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _class_report(spark, tables_dir)[0]


def resolve_time_scenarios(spark: SparkSession, tables_dir: str,
                           as_of: str = "2025-01-01 12:00:00") -> DataFrame:
    return ops.resolve_scenarios(read_table(spark, tables_dir, "time_scenarios"), as_of)


def _hourly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense hourly counts of every series with the series' mean."""
    hourly = series.dense_hourly(load_clean(spark, tables_dir, COUNT_COLUMNS))
    return hourly.withColumn("series_mean", F.avg("n").over(Window.partitionBy("location_id")))


def fit_hourly_load(spark: SparkSession, tables_dir: str,
                    registry: ModelRegistry | None = None) -> tuple[PipelineModel, DataFrame]:
    """Forest regressor of each hour's load relative to the series' mean hourly count.

    Relative loads keep series of any size apart; weighting by the squared
    mean makes the errors count in offences.
    """
    registry = registry or registry_for(spark, tables_dir)
    hourly = _materialize(spark, _hourly_rows(spark, tables_dir), "hourly")
    train = hourly.where("series_mean > 0").withColumns({
        "label": F.col("n") / F.col("series_mean"), "weight": F.col("series_mean") * F.col("series_mean")})
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["hour", "series_mean"], outputCol="hourly_features"),
        RandomForestRegressor(featuresCol="hourly_features", labelCol="label", weightCol="weight",
                              predictionCol="hourly_ratio", numTrees=HOURLY_TREES,
                              maxDepth=HOURLY_DEPTH, seed=ops.SEED, featureSubsetStrategy="all")])
    model = pipeline.fit(train)
    registry.save_model("hourly_load", model, {"features": ["hour", "series_mean"]})
    return model, hourly


def _hourly_predictions(model: PipelineModel, hourly: DataFrame) -> DataFrame:
    return model.transform(hourly).select(
        "location_id", "hour", F.col("n").alias("actual"),
        F.greatest(F.lit(0.0), F.col("hourly_ratio") * F.col("series_mean")).alias("predicted"))


def hourly_load_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the hourly load model; expected beside actual load of every series and hour."""
    return _hourly_predictions(*fit_hourly_load(spark, tables_dir))


def _saved_hourly_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curve of the saved model, fitted only if none is saved."""
    registry = registry_for(spark, tables_dir)
    if not registry.has("hourly_load"):
        return hourly_load_curve(spark, tables_dir)
    return _hourly_predictions(registry.load("hourly_load"), _hourly_rows(spark, tables_dir))


def predict_time_scenarios(spark: SparkSession, tables_dir: str,
                           as_of: str = "2025-01-01 12:00:00") -> DataFrame:
    """Likeliest site, vehicle and offence per scenario, with the network's hourly curve."""
    resolved = ops.resolve_scenarios(read_table(spark, tables_dir, "time_scenarios"), as_of)
    models = target_models(spark, tables_dir)
    curve = _saved_hourly_curve(spark, tables_dir).where(F.col("location_id").isNull())
    curve_row = one_row(curve.agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "predicted"))).alias("m"),
        F.transform(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("predicted")).alias("neg"),
                                                                 F.col("hour")))), 1, 3),
                    lambda x: x["hour"]).alias("peak")))
    hour_map = F.create_map(*[x for h, p in sorted(curve_row.m.items())
                              for x in (F.lit(int(h)), F.lit(float(p)))])
    peak = F.array(*[F.lit(int(h)) for h in curve_row.peak])
    scored = resolved.withColumn("cell", joint_forest.moment())
    out = {"location": "location", "vehicle_type": "vehicle", "offence": "offence"}
    cols = ["scenario_id"]
    for target, name in out.items():
        scored = scored.join(models[target].withColumnRenamed("top", f"{name}_top3"), "cell", "left")
        cols += [F.col(f"{name}_top3")[0]["label"].alias(f"{name}_label"), f"{name}_top3"]
    return scored.select(*cols, peak.alias("peak_hours"), hour_map.alias("hour_predictions"))


def feature_importance_report(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Impurity importances of every classifier (hotspot and the three targets), ranked.

    Uses the latest saved models (fitting any that are not saved yet).
    """
    hot = hotspot_model(spark, tables_dir)
    rows = [("hotspot", f, v) for f, v in ops.importances(hot, ops.HOTSPOT_FEATURES)]
    registry = registry_for(spark, tables_dir)
    for target in target_models(spark, tables_dir):
        rows += [(target, f, v) for f, v in registry.meta(target)["importances"]]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    write_json(ranked.coalesce(1), f"{out_dir or shared_dir(spark, 'importances')}/feature_importance")
    return ranked


def hours_to_watch(importances: dict[int, float], k: int = 3) -> list[int]:
    """The k hours with the largest importance, ties to the earlier; fixed hours if none has any."""
    if not any(v > 0 for v in importances.values()):
        return FALLBACK_HOURS
    return sorted(importances, key=lambda h: (-importances[h], h))[:k]


def hours_from_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hours that tell hotspots apart best.

    The hotspot forest is fitted with one 0/1 feature per hour of the day
    instead of the hour's number, so that every hour has an importance of its
    own.  The forest is saved and used again.
    """
    registry = registry_for(spark, tables_dir)
    if not registry.has("hotspot_hours"):
        hours = [f"hour_{h}" for h in range(24)]
        features = [f for f in ops.HOTSPOT_FEATURES if f != "hour"] + hours
        rows = ops.one_hot(_hotspot_training_rows(spark, tables_dir), "hour", list(range(24)), drop_first=False)
        model, leaf = ops.fit_forest(rows.where("split = 'train'"), features, "hotspot_label", ["0", "1"],
                                     HOTSPOT_SPEC, "hotspot_hours")
        registry.save_model("hotspot_hours", model, {"features": features, "min_leaf_rows": leaf,
                                                     "importances": ops.importances(model, features)})
    saved = dict(registry.meta("hotspot_hours")["importances"])
    by_hour = {h: float(saved[f"hour_{h}"]) for h in range(24)}
    return spark.createDataFrame([(hours_to_watch(by_hour), by_hour)], "top_hours array<int>, hour_importances map<int,double>")


def _hourly_mode_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = load_clean(spark, tables_dir).where(F.col("offence_code").isNotNull())
    rows = ops.random_split(clean)
    per_hour, overall = ops.hourly_mode_predictor(rows.where(F.col("split") == "train"))
    return ops.apply_hourly_mode(rows, per_hour, overall).withColumnRenamed("offence_code", "true_label")


def _hourly_mode_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_hourly_mode_rows(spark, tables_dir).where(F.col("split") == "test")
            .groupBy("true_label", "predicted_label").agg(F.count(F.lit(1)).alias("n")))


def confusion_matrix_hourly_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_hourly_mode_pairs(spark, tables_dir))


def classification_report_hourly_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(_hourly_mode_pairs(spark, tables_dir))


def accuracy_by_split_hourly_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy_by(_hourly_mode_rows(spark, tables_dir), ["split"], "true_label",
                               "predicted_label")


def save_and_reload_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save every model, scaler and dictionary; reload each by name and re-check it.

    Returns one row per saved entry: its kind and path, the rows re-scored with
    the reloaded copy and how many predictions differ from the fitted model.
    """
    from roadsight.plans import forecast
    registry = registry_for(spark, tables_dir)
    checks = []

    def compare(name: str, fitted, rows: DataFrame, out_col: str) -> None:
        reloaded = registry.load(name)
        first = fitted.transform(rows).select("*", F.col(out_col).alias("_first"))
        first = first.drop(*[c for c in first.columns if c.startswith(name.split("_")[0]) and c != "_first"
                             and c not in rows.columns])
        both = reloaded.transform(first.select(*rows.columns, "_first"))
        diff = both.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(~F.col(out_col).eqNullSafe(F.col("_first"))).alias("bad")).collect()[0]
        entry = registry.latest(name)
        checks.append((name, entry.kind, entry.path, int(diff.n), int(diff.bad)))

    hot, hot_rows = fit_hotspot_model(spark, tables_dir, registry)
    compare("hotspot", hot, hot_rows, "hotspot_prediction")
    models, rows, _ = fit_target_models(spark, tables_dir, registry=registry)
    for target, model in models.items():
        both = rows.select("cell").join(model, "cell", "left").join(registry.load(target).withColumnRenamed("top", "again"), "cell", "left")
        diff = one_row(both.agg(F.count("*").alias("n"), F.count_if(~F.col("top").eqNullSafe(F.col("again"))).alias("bad")))
        entry = registry.latest(target)
        checks.append((target, entry.kind, entry.path, diff.n, diff.bad))
    hourly, hourly_rows = fit_hourly_load(spark, tables_dir, registry)
    compare("hourly_load", hourly, hourly_rows, "hourly_ratio")
    fc, stats, data = forecast.fit_forecaster(spark, tables_dir, registry)
    compare("forecaster", fc, data, "forecast_z")
    for name in ["label_dictionary", "forecaster_scaler", "forecaster_losses"]:
        entry = registry.latest(name)
        checks.append((name, entry.kind, entry.path, registry.load(name).count(), 0))
    return spark.createDataFrame(checks, "name string, kind string, path string, rows_checked bigint, "
                                         "mismatches bigint")
