"""Jobs over the header-less two-measurement set (``_c0`` label, ``_c1`` and
``_c2`` measurements)."""

from __future__ import annotations

import time

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.learn.evaluation import accuracy_report, hard_prediction_auc, roc_auc
from tablekit.plans.report import JobResult
from tablekit.runtime import prepare_session
from tablekit.tables import read_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "battle_points")


def battle_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the first measurement as a score for the label (null when
    one class is absent)."""
    auc = roc_auc(_points(spark, data_dir), "_c0", "_c1")
    return spark.createDataFrame([(auc,)], "auc double")


def run_battle_tree_auc(spark: SparkSession, data_dir: str) -> JobResult:
    rows = _points(spark, data_dir).where(F.col("_c1").isNotNull() & F.col("_c2").isNotNull())
    data = VectorAssembler(inputCols=["_c1", "_c2"], outputCol="features").transform(
        rows.withColumn("label", F.col("_c0").cast("double"))
    )
    tree = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=12345)
    start = time.perf_counter()
    model = tree.fit(data)
    seconds = time.perf_counter() - start
    scored = model.transform(data).select("label", "prediction")
    report = {"training_seconds": seconds, "auc": hard_prediction_auc(scored)}
    report.update(accuracy_report(scored))
    return JobResult(scored, report)


def battle_tree_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 tree on the two measurements; every row's label and hard
    prediction.  Training time and the ROC area are logged."""
    return run_battle_tree_auc(spark, data_dir).logged("battle_tree_auc")


# Reference SQL (DuckDB dialect): the rank-sum form of the ROC area, ties
# taking their average rank.
BATTLE_SCORE_AUC_SQL = """
WITH d AS (SELECT CASE WHEN _c0 = 1 THEN 1 ELSE 0 END AS pos, _c1 AS s FROM battle_points WHERE _c1 IS NOT NULL),
r AS (SELECT pos, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS ar FROM d),
t AS (SELECT sum(pos) AS p, count(*) - sum(pos) AS n, sum(CASE WHEN pos = 1 THEN ar ELSE 0 END) AS rs FROM r)
SELECT CASE WHEN p = 0 OR n = 0 THEN NULL ELSE (rs - p * (p + 1) / 2.0) / (p * n) END AS auc FROM t
"""
