"""Model jobs: the laws each one promises, checked on the regular tables."""

import numpy as np
import pytest
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from tablekit.learn.evaluation import accuracy_report, hard_prediction_auc, roc_auc
from tablekit.learn.features import key_fold, key_split
from tablekit.plans import battle, passengers

from .helpers import murmur3_32


def test_hard_prediction_auc_and_accuracy_fixture(spark):
    # 3 true positives, 1 false negative, 1 true negative, 1 false positive.
    df = spark.createDataFrame([(1.0, 1.0)] * 3 + [(1.0, 0.0), (0.0, 0.0), (0.0, 1.0)], "label double, prediction double")
    assert hard_prediction_auc(df) == pytest.approx(0.625)
    assert accuracy_report(df)["accuracy"] == pytest.approx(0.666667, abs=1e-6)


def test_roc_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 0.7)], "label int, score double")
    assert roc_auc(df, "label", "score") is None


def test_polynomial_order(spark):
    df = spark.createDataFrame([(Vectors.dense([2.0, 3.0, 5.0]),)], ["v"])
    out = PolynomialExpansion(degree=2, inputCol="v", outputCol="p").transform(df).first()["p"]
    assert list(out) == [2, 4, 3, 6, 9, 5, 10, 15, 25]


def test_key_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in key_split(df.repartition(7), "k").collect()}
    b = {r["k"]: r["split"] for r in key_split(df.coalesce(1), "k").collect()}
    assert a == b
    share = sum(v == "training" for v in a.values()) / len(a)
    assert 0.65 < share < 0.75
    folds = [r["fold"] for r in key_fold(df, "k", 3).collect()]
    assert set(folds) == {0, 1, 2}


def test_name_hashed_tf_matches_murmur3(spark, sf001):
    tokens = {r["passenger_id"]: r["tokens"] for r in passengers.passenger_name_tokens(spark, sf001).collect()}
    tf = passengers.passenger_name_hashed_tf(spark, sf001).collect()
    assert len(tf) == len(tokens)
    for r in tf[:300]:
        expected = {}
        for t in tokens[r["passenger_id"]]:
            b = murmur3_32(t.encode("utf-8")) % 1000
            expected[b] = expected.get(b, 0) + 1
        assert list(r["indices"]) == sorted(expected)
        assert list(r["counts"]) == [float(expected[i]) for i in sorted(expected)]


def test_pca_projection_matches_numpy(spark, sf001):
    split = {r["passenger_id"]: r["split"] for r in passengers.passenger_split(spark, sf001).collect()}
    poly = passengers.passenger_polynomial_features(spark, sf001).collect()
    ids = [r["passenger_id"] for r in poly]
    x = np.array([list(r["poly"]) for r in poly])
    train = np.array([split[i] == "training" for i in ids])
    lo, hi = x[train].min(axis=0), x[train].max(axis=0)
    rng = np.where(hi > lo, hi - lo, 1.0)
    scaled = np.where(hi > lo, (x - lo) / rng, 0.5)
    norms = np.abs(scaled).sum(axis=1, keepdims=True)
    normed = np.where(norms > 0, scaled / np.where(norms > 0, norms, 1), scaled)
    cov = np.cov(normed[train], rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:15]]
    expected = normed @ top
    got = {r["passenger_id"]: list(r["pca"]) for r in passengers.passenger_pca_projection(spark, sf001).collect()}
    g = np.array([got[i] for i in ids])
    for j in range(15):
        col = g[:, j]
        sign = 1.0 if np.dot(col, expected[:, j]) >= 0 else -1.0
        assert np.allclose(col * sign, expected[:, j], atol=1e-6)


def _beats_majority(result, key="majority_share", slack=0.0):
    assert result.report["accuracy"] >= result.report[key] - slack


def test_trees_on_all_rows_beat_majority(spark, sf001):
    for run in (passengers.run_passenger_tree_without_nulls, passengers.run_passenger_tree_default_fill,
                passengers.run_passenger_tree_mean_impute):
        r = run(spark, sf001)
        _beats_majority(r)
        assert r.report["error"] == pytest.approx(1 - r.report["accuracy"])
        assert set(x[0] for x in r.frame.select("prediction").distinct().collect()) <= {0.0, 1.0}


def test_holdout_pipelines_beat_test_majority(spark, sf001):
    test_ids = {r["passenger_id"] for r in passengers.passenger_split(spark, sf001).where("split = 'test'").collect()}
    r = passengers.run_passenger_holdout_tree(spark, sf001)
    _beats_majority(r, "test_majority_share", slack=0.02)
    assert {x[0] for x in r.frame.select("passenger_id").collect()} == test_ids
    for run in (passengers.run_passenger_categorical_tree, passengers.run_passenger_scaled_tree,
                passengers.run_passenger_polynomial_tree, passengers.run_passenger_pca_tree,
                passengers.run_passenger_text_tree):
        _beats_majority(run(spark, sf001), "test_majority_share")


def test_pca_logistic_probability_agrees_with_prediction(spark, sf001):
    r = passengers.run_passenger_pca_logistic(spark, sf001)
    _beats_majority(r, "test_majority_share")
    bad = r.frame.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count()
    assert bad == 0


def test_staged_pipeline_survives_save_and_reload(spark, sf001):
    r = passengers.run_passenger_staged_tree(spark, sf001)
    assert r.report["reloaded_differences"] == 0
    _beats_majority(r, "test_majority_share")
    model = r.report["model"]
    copied = model.copy()
    assert [type(s).__name__ for s in copied.stages] == [type(s).__name__ for s in model.stages]


def test_battle_tree_auc(spark, sf001):
    r = battle.run_battle_tree_auc(spark, sf001)
    assert r.report["auc"] > 0.5 and r.report["training_seconds"] > 0
    rows = spark.read.parquet(f"{sf001}/battle_points.parquet").dropna(subset=["_c1", "_c2"]).count()
    assert r.frame.count() == rows


def test_longest_name_sql_aggregate_matches_job(spark, sf001):
    from tablekit.plans import names
    job = sorted(tuple(r) for r in names.longest_name_by_year(spark, sf001).collect())
    spark.read.parquet(f"{sf001}/state_names.parquet").createOrReplaceTempView("state_names_sql_test")
    via_sql = spark.sql(
        f"SELECT year, {names.LONGEST_NAME_FUNCTION}(name) AS longest_name FROM state_names_sql_test GROUP BY year"
    ).collect()
    assert sorted(tuple(r) for r in via_sql) == job


def test_random_forest_is_repeatable(spark, data_root):
    small = f"{data_root}/sf0.001"
    a = passengers.run_passenger_random_forest(spark, small)
    b = passengers.run_passenger_random_forest(spark, small)
    assert sorted(tuple(r) for r in a.frame.collect()) == sorted(tuple(r) for r in b.frame.collect())
    _beats_majority(a, "test_majority_share")


def test_cross_validation_chooses_the_best_setting(spark, data_root):
    r = passengers.run_passenger_cross_validation(spark, f"{data_root}/sf0.001")
    rows = r.frame.collect()
    assert sorted((x["num_features"], x["k"]) for x in rows) == [(100, 10), (100, 100), (1000, 10), (1000, 100)]
    chosen = [x for x in rows if x["chosen"]]
    assert len(chosen) == 1
    assert chosen[0]["mean_accuracy"] == max(x["mean_accuracy"] for x in rows)
    assert r.report["reloaded_differences"] == 0


def test_models_are_compared_on_the_same_passengers(spark, sf001):
    few = {"small": passengers._expanded(passengers._tree()), "text": passengers._text_pipeline(passengers._tree(), 50, 5)}
    rows = passengers.run_passenger_model_comparison(spark, sf001, few).frame.collect()
    assert {r.model for r in rows} == {"passenger_rule_accuracy", *few}
    assert len({(r.n, r.true_positives + r.false_negatives) for r in rows}) == 1
    assert all(r.true_positives + r.false_positives + r.true_negatives + r.false_negatives == r.n for r in rows)
    assert [r.error for r in rows] == sorted(r.error for r in rows)
    rule, alone = next(r for r in rows if r.model == "passenger_rule_accuracy"), passengers.passenger_rule_accuracy(spark, sf001).first()
    assert (rule.n, rule.accuracy, rule.error) == (alone.n, pytest.approx(alone.accuracy), pytest.approx(alone.error))
    polynomial = passengers.run_passenger_polynomial_tree(spark, sf001).report["accuracy"]
    assert next(r.accuracy for r in rows if r.model == "small") == pytest.approx(polynomial)


def test_node_batches_of_four_tasks_fit_an_executor():
    assert 4 * passengers._forest().getMaxMemoryInMB() <= 1024
