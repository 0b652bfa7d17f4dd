"""Evaluation: regression errors, accuracy, confusion matrix and classification report.

These take any table of actual and predicted values, so trained models and
simple stand-in predictors are evaluated the same way.  Every metric is a
grouped aggregate over (true, predicted) pair counts; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, group: list[str], predicted: str = "predicted",
                       actual: str = "actual", tolerance: float = 5.0) -> DataFrame:
    """n, MSE, RMSE, MAE, share within tolerance (percent) and bias per group."""
    e = F.col(predicted) - F.col(actual)
    return (df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.avg(F.when(F.abs(e) <= tolerance, 1.0).otherwise(0.0)) * 100).alias("within_5_pct"),
        F.avg(e).alias("bias"))
        .withColumn("rmse", F.sqrt("mse")))


def _div0(a: Column, b: Column) -> Column:
    """a / b with 0 / 0 (or any division by zero) counted as 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(pairs: DataFrame, group: list[str] = ()) -> DataFrame:
    """Per-class precision/recall/F1/support plus accuracy, macro and weighted rows.

    ``pairs`` holds ``true_label``, ``predicted_label`` and a count ``n``.
    Classes are the union of true and predicted labels, so support can be 0.
    """
    group = list(group)
    truth = pairs.groupBy(*group, F.col("true_label").alias("label")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("true_label") == F.col("predicted_label"), F.col("n")).otherwise(0))
        .alias("correct"))
    guessed = pairs.groupBy(*group, F.col("predicted_label").alias("label")).agg(
        F.sum("n").alias("predicted"))
    per_class = (truth.join(guessed, [*group, "label"], "full_outer")
                 .fillna(0, ["support", "correct", "predicted"]))
    p = _div0(F.col("correct"), F.col("predicted"))
    r = _div0(F.col("correct"), F.col("support"))
    per_class = per_class.select(
        *group, "label", p.alias("precision"), r.alias("recall"),
        F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0).alias("f1"),
        F.col("support").cast("bigint").alias("support"), "correct")
    totals = per_class.groupBy(*group).agg(
        F.sum("support").alias("_s"), F.sum("correct").alias("_c"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"))
    s = F.col("_s").cast("bigint")
    extra = totals.select(*group, F.explode(F.array(
        F.struct(F.lit("__accuracy__").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), _div0(F.col("_c"), F.col("_s")).alias("f1"),
                 s.alias("support")),
        F.struct(F.lit("__macro__").alias("label"), F.col("_mp").alias("precision"),
                 F.col("_mr").alias("recall"), F.col("_mf").alias("f1"), s.alias("support")),
        F.struct(F.lit("__weighted__").alias("label"), _div0(F.col("_wp"), F.col("_s")).alias("precision"),
                 _div0(F.col("_wr"), F.col("_s")).alias("recall"),
                 _div0(F.col("_wf"), F.col("_s")).alias("f1"), s.alias("support")))).alias("x")
    ).select(*group, "x.*")
    return per_class.drop("correct").unionByName(extra)


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Counts for every (true, predicted) pair of the labels seen, zeros included.

    The grid has L x L rows for L distinct labels; L is the number of classes,
    not a data-sized quantity.
    """
    labels = (pairs.select(F.col("true_label").alias("label"))
              .union(pairs.select(F.col("predicted_label").alias("label"))).distinct())
    all_labels = labels.agg(F.collect_list("label")).scalar()
    grid = labels.select(F.col("label").alias("true_label"),
                         F.explode(all_labels).alias("predicted_label"))
    return (grid.join(pairs, ["true_label", "predicted_label"], "left")
            .select("true_label", "predicted_label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def accuracy_by(df: DataFrame, group: list[str], true_col: str, pred_col: str) -> DataFrame:
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col(true_col) == F.col(pred_col), 1.0).otherwise(0.0)).alias("accuracy"))
