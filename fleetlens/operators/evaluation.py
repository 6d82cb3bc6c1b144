"""Classification metrics over a table of true labels, predictions and class probabilities.

Label metrics all derive from one confusion table, ``groupBy(label,
prediction).count()``, whose size is bounded by the number of class pairs.
Classes are the union of true and predicted labels, and 0/0 counts as 0.
Probability columns are named ``p_<class>``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ranking import preceding_sum, share_bucket

ACCURACY_GATE = 0.9
F1_MACRO_GATE = 0.8
LOG_LOSS_EPS = 1e-15


def confusion_matrix(df: DataFrame, label: str = "target_class", prediction: str = "prediction") -> DataFrame:
    return (
        df.groupBy(F.col(label).alias("target_class"), F.col(prediction).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("cars"))
    )


def class_stats(confusion: DataFrame) -> DataFrame:
    """Per class: support (true count), predicted count and true positives."""
    true_side = confusion.select(
        F.col("target_class").alias("class_label"),
        F.col("cars").alias("support"),
        F.lit(0).cast("long").alias("predicted"),
        F.when(F.col("target_class") == F.col("prediction"), F.col("cars")).otherwise(0).alias("tp"),
    )
    pred_side = confusion.select(
        F.col("prediction").alias("class_label"),
        F.lit(0).cast("long").alias("support"),
        F.col("cars").alias("predicted"),
        F.lit(0).cast("long").alias("tp"),
    )
    return (
        true_side.unionByName(pred_side)
        .groupBy("class_label")
        .agg(
            F.sum("support").cast("long").alias("support"),
            F.sum("predicted").cast("long").alias("predicted"),
            F.sum("tp").cast("long").alias("true_positives"),
        )
        .withColumn(
            "f1",
            F.coalesce(
                F.try_divide(2 * F.col("true_positives"), F.col("support") + F.col("predicted")), F.lit(0.0)
            ),
        )
        .withColumn(
            "recall", F.coalesce(F.try_divide(F.col("true_positives"), F.col("support")), F.lit(0.0)).cast("double")
        )
    )


def label_metrics(df: DataFrame, label: str = "target_class", prediction: str = "prediction") -> DataFrame:
    """One row: n, accuracy, f1_macro, f1_weighted and recall (macro)."""
    stats = class_stats(confusion_matrix(df, label, prediction))
    return stats.agg(
        F.sum("support").cast("long").alias("n"),
        F.try_divide(F.sum("true_positives"), F.sum("support")).cast("double").alias("accuracy"),
        F.avg("f1").alias("f1_macro"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).cast("double").alias("f1_weighted"),
        F.avg("recall").alias("recall"),
    )


def accuracy(df: DataFrame, label: str = "target_class", prediction: str = "prediction") -> DataFrame:
    return label_metrics(df, label, prediction).select("n", "accuracy")


def f1_macro(df: DataFrame, label: str = "target_class", prediction: str = "prediction") -> DataFrame:
    return label_metrics(df, label, prediction).select("f1_macro")


def f1_weighted(df: DataFrame, label: str = "target_class", prediction: str = "prediction") -> DataFrame:
    return label_metrics(df, label, prediction).select("f1_weighted")


def recall_by_class(df: DataFrame, label: str = "target_class", prediction: str = "prediction") -> DataFrame:
    """Per class: support, true positives, recall, and the macro recall on every row."""
    stats = class_stats(confusion_matrix(df, label, prediction))
    macro = stats.agg(F.avg("recall").alias("recall_macro"))
    return stats.crossJoin(macro).select("class_label", "support", "true_positives", "recall", "recall_macro")


def probability_columns(df: DataFrame, prefix: str = "p_") -> dict[str, str]:
    """Class name -> probability column, for every column named ``<prefix><class>``."""
    return {c[len(prefix):]: c for c in df.columns if c.startswith(prefix)}


def _long_scores(df: DataFrame, label: str, prefix: str) -> DataFrame:
    probs = probability_columns(df, prefix)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).alias("class_label"), F.col(c).cast("double").alias("score")) for k, c in probs.items()])
    )
    return df.select(F.col(label).alias("_label"), stacked.alias("_s")).select(
        "_s.class_label", "_s.score", (F.col("_label") == F.col("_s.class_label")).alias("positive")
    )


def roc_auc_by_class(df: DataFrame, label: str = "target_class", prefix: str = "p_") -> DataFrame:
    """One-vs-rest AUC per class from its probability column, ties counting half.

    Rows are first counted per (class, score); the count of negatives below
    each score is then a running sum taken bucket by bucket, so no class is
    sorted in a single task. AUC is NULL when a class has no positives or no
    negatives; ``auc_macro`` is the mean of the non-NULL values.
    """
    scores = _long_scores(df, label, prefix)
    counts = scores.groupBy("class_label", "score").agg(
        F.count(F.when(F.col("positive"), 1)).alias("pos"),
        F.count(F.when(~F.col("positive"), 1)).alias("neg"),
    )
    below = preceding_sum(
        counts, ["class_label"], [F.col("score")], share_bucket(F.col("score")), F.col("neg"), "neg_below"
    )
    per_class = below.groupBy("class_label").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_u"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    auc = per_class.select(
        "class_label", F.try_divide(F.col("_u"), F.col("_p") * F.col("_n")).cast("double").alias("auc")
    )
    macro = auc.agg(F.avg("auc").alias("auc_macro"))
    return auc.crossJoin(macro)


def log_loss(df: DataFrame, label: str = "target_class", prefix: str = "p_") -> DataFrame:
    """One row: n and the mean of -ln(max(p, 1e-15)), p being the true class's probability."""
    probs = probability_columns(df, prefix)
    p_true = reduce(
        lambda acc, kc: acc.when(F.col(label) == F.lit(kc[0]), F.col(kc[1])),
        list(probs.items())[1:],
        F.when(F.col(label) == F.lit(next(iter(probs))), F.col(next(iter(probs.values())))),
    )
    p_true = F.coalesce(p_true, F.lit(0.0))
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(-F.log(F.greatest(p_true, F.lit(LOG_LOSS_EPS)))).alias("log_loss"),
    )


def metrics_report(df: DataFrame, label: str = "target_class", prediction: str = "prediction", prefix: str = "p_") -> DataFrame:
    """One record: accuracy, f1_macro, f1_weighted, roc_auc (macro one-vs-rest) and recall (macro)."""
    lm = label_metrics(df, label, prediction)
    auc = roc_auc_by_class(df, label, prefix).agg(F.first("auc_macro").alias("roc_auc"))
    return lm.crossJoin(auc).select("accuracy", "f1_macro", "f1_weighted", "roc_auc", "recall")


def quality_report(
    aligned: DataFrame,
    label: str = "target_class",
    prediction: str = "prediction",
    accuracy_gate: float = ACCURACY_GATE,
    f1_gate: float = F1_MACRO_GATE,
) -> DataFrame:
    """Two rows (accuracy, f1_macro) with value, threshold and whether it passed."""
    lm = label_metrics(aligned, label, prediction)
    rows = F.explode(
        F.array(
            F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"), F.lit(float(accuracy_gate)).alias("threshold")),
            F.struct(F.lit("f1_macro").alias("metric"), F.col("f1_macro").alias("value"), F.lit(float(f1_gate)).alias("threshold")),
        )
    )
    return lm.select(rows.alias("r")).select(
        "r.metric", "r.value", "r.threshold", F.coalesce(F.col("r.value") >= F.col("r.threshold"), F.lit(False)).alias("passed")
    )


class QualityGateError(AssertionError):
    """The predictions missed at least one quality threshold."""


def enforce_quality_gate(report: DataFrame) -> DataFrame:
    """Raise ``QualityGateError`` when any metric of ``report`` missed its threshold."""
    rows = report.collect()
    failed = [f"{r['metric']}={r['value']:.4f} < {r['threshold']}" for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError("quality gate failed: " + ", ".join(failed))
    return report
