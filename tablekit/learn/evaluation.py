"""Classification metrics computed by distributed aggregates."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """Rows, accuracy (share of rows with prediction == label) and error."""
    r = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    ).first()
    acc = r["accuracy"]
    return {"n": r["n"], "accuracy": acc, "error": None if acc is None else 1.0 - acc}


def majority_share(df: DataFrame, label: str = "label") -> float:
    """Share of the most frequent label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    r = counts.agg(F.max("n").alias("top"), F.sum("n").alias("all")).first()
    return (r["top"] / r["all"]) if r["all"] else 0.0


def roc_auc(df: DataFrame, label: str, score: str) -> float | None:
    """Area under the ROC curve of ``score`` for the 0/1 ``label``.

    Exact (no binning): the probability that a random positive scores above a
    random negative, ties counting one half.  Spark sorts the distinct scores
    across the cluster and sums the curve per partition.  None when one class
    is absent.
    """
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    c = rows.agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) != 1, 1)).alias("neg"),
    ).first()
    if not c["pos"] or not c["neg"]:
        return None
    prepared = rows.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    return ev.evaluate(prepared)


def hard_prediction_auc(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """ROC area of 0/1 predictions, which equals (TPR + TNR) / 2."""
    return roc_auc(df, label, prediction)
