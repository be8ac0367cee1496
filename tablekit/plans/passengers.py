"""Jobs over the passenger list: cleaning, feature steps and survival
classifiers.

Rows sharing a passenger_id are copies and count once.  ``survived`` is the
label.  Every split-based job uses the same key-based 70/30 split (seed
12345), and every learned step is fitted on the training rows only.

Each ``run_*`` function returns a ``JobResult`` (rows plus reported
figures); the plain function of the same name returns the rows and logs the
figures.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (
    PCA, Imputer, MinMaxScaler, Normalizer, PolynomialExpansion, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.sql_functions import mismatch_flag
from tablekit.learn.evaluation import accuracy_report, majority_share
from tablekit.learn.features import (
    TEST, TITLE_WORDS, TRAINING, fitting_layout, hashed_tf_stage, key_fold, key_split, name_token_stages,
    passenger_frame, sparse_parts, typed_passengers,
)
from tablekit.learn.forests import PartedForestClassifier
from tablekit.learn.pipelines import tabular_pipeline
from tablekit.learn.stages import ProfileRows
from tablekit.operators.cleaning import drop_incomplete, fill_defaults
from tablekit.plans.report import JobResult
from tablekit.runtime import fresh_path, prepare_session, shared_root, stored
from tablekit.tables import read_table

NUMERIC = ["pclass", "sibsp", "parch", "age", "fare"]
CATEGORICAL = ["sex", "embarked"]
SMALL_NUMERIC = ["pclass", "sibsp", "parch"]
SEED = 12345


# ---- inputs -----------------------------------------------------------------

def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per passenger (see ``passenger_frame``), laid out by
    passenger id for model fitting (see ``fitting_layout``).  Copies share an id,
    so they are removed inside the partitions, without another shuffle."""
    dealt = fitting_layout(read_table(prepare_session(spark), data_dir, "passengers"), "passenger_id")
    return passenger_frame(dealt).sortWithinPartitions("passenger_id")


def split_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed passengers tagged ``training`` or ``test``."""
    return key_split(passengers(spark, data_dir), "passenger_id", seed=SEED, train_weight=0.7)


def _training(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == TRAINING)


def _test(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == TEST)


def _fit_on_training(stages: list, frame: DataFrame) -> DataFrame:
    """Fit ``stages`` on the training rows and apply them to every row."""
    training = _training(frame).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=stages).fit(training).transform(frame)
    finally:
        training.unpersist()


def _tree() -> DecisionTreeClassifier:
    """Spark's default tree: gini impurity, depth 5, 32 bins; fixed seed."""
    return DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=SEED)


# ---- cleaning and feature steps ----------------------------------------------

def passenger_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's split, ``training`` or ``test``."""
    return split_passengers(spark, data_dir).select("passenger_id", "split")


def passenger_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with class, siblings, parents and age all present."""
    p = passengers(spark, data_dir)
    kept = drop_incomplete(p, ["pclass", "sibsp", "parch", "age"])
    return kept.select("passenger_id", F.col("label").alias("survived"), "pclass", "sibsp", "parch", "age")


# Fixed fill values: first class, no siblings or spouses, no parents or children.
PASSENGER_DEFAULTS = {"pclass": 1.0, "sibsp": 0.0, "parch": 0.0}


def passenger_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing class, siblings and parents replaced by fixed defaults."""
    filled = fill_defaults(passengers(spark, data_dir), PASSENGER_DEFAULTS)
    return filled.select("passenger_id", "pclass", "sibsp", "parch")


def _imputer(cols=NUMERIC) -> Imputer:
    return Imputer(inputCols=list(cols), outputCols=[f"{c}_imputed" for c in cols], strategy="mean")


def _indexer() -> StringIndexer:
    return StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_index" for c in CATEGORICAL],
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def passenger_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric values with nulls replaced by the training-split mean."""
    out = _fit_on_training([_imputer()], split_passengers(spark, data_dir))
    return out.select("passenger_id", *[f"{c}_imputed" for c in NUMERIC])


def passenger_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and port indexed by descending training frequency (ties by value);
    null and unseen values share the next index."""
    out = _fit_on_training([_indexer()], split_passengers(spark, data_dir))
    return out.select("passenger_id", "sex_index", "embarked_index")


def _scaled_stages() -> list:
    return [
        _imputer(),
        VectorAssembler(inputCols=[f"{c}_imputed" for c in NUMERIC], outputCol="imputed"),
        MinMaxScaler(inputCol="imputed", outputCol="scaled"),
    ]


def passenger_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five imputed values rescaled to the training range."""
    out = _fit_on_training(_scaled_stages(), split_passengers(spark, data_dir))
    return out.select("passenger_id", vector_to_array("scaled").alias("features"))


def passenger_l1_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled vector divided by its L1 norm (a zero vector stays)."""
    stages = _scaled_stages() + [Normalizer(p=1.0, inputCol="scaled", outputCol="normalized")]
    out = _fit_on_training(stages, split_passengers(spark, data_dir))
    return out.select("passenger_id", vector_to_array("normalized").alias("features"))


def _seven_feature_stages() -> list:
    return [
        _indexer(),
        _imputer(),
        VectorAssembler(inputCols=[f"{c}_imputed" for c in NUMERIC] + [f"{c}_index" for c in CATEGORICAL],
                        outputCol="tabular"),
        PolynomialExpansion(degree=2, inputCol="tabular", outputCol="expanded"),
    ]


def passenger_polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 35 monomials of degree one and two of the seven features."""
    out = _fit_on_training(_seven_feature_stages(), split_passengers(spark, data_dir))
    return out.select("passenger_id", vector_to_array("expanded").alias("poly"))


def passenger_pca_projection(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The 35 expanded features, scaled and L1-normalised, projected onto the
    first ``k`` principal components of the training rows."""
    stages = _seven_feature_stages() + [
        MinMaxScaler(inputCol="expanded", outputCol="scaled"),
        Normalizer(p=1.0, inputCol="scaled", outputCol="normalized"),
        PCA(k=k, inputCol="normalized", outputCol="components"),
    ]
    out = _fit_on_training(stages, split_passengers(spark, data_dir))
    return out.select("passenger_id", vector_to_array("components").alias("pca"))


def passenger_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each name, titles removed."""
    out = Pipeline(stages=name_token_stages("name", "tokens")).fit(passengers(spark, data_dir))
    return out.transform(passengers(spark, data_dir)).select("passenger_id", "tokens")


def passenger_name_hashed_tf(spark: SparkSession, data_dir: str, num_features: int = 1000) -> DataFrame:
    """Name tokens counted into hashed buckets: occupied bucket indices
    ascending and the token count in each."""
    stages = name_token_stages("name", "tokens") + [hashed_tf_stage("tokens", "name_tf", num_features)]
    p = passengers(spark, data_dir)
    out = Pipeline(stages=stages).fit(p).transform(p)
    idx, vals = sparse_parts("name_tf")
    return out.select("passenger_id", idx.alias("indices"), vals.alias("counts"))


def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and nulls per column of the raw passenger table, recorded by a
    pass-through pipeline step that hands the rows on unchanged."""
    prepare_session(spark)
    raw = read_table(spark, data_dir, "passengers")
    stage = ProfileRows(label="passengers")
    stage.transform(raw)
    profile = stage.last_profile()
    rows = [(c, int(profile[c][0]), int(profile[c][1])) for c in raw.columns]
    return spark.createDataFrame(rows, "column_name string, n_rows bigint, n_null bigint")


# ---- a fixed rule -------------------------------------------------------------

def _with_rule(test: DataFrame) -> DataFrame:
    return test.withColumn("prediction", F.when(F.col("sex") == "female", F.lit(1.0)).otherwise(F.lit(0.0)))


def _rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _test(split_passengers(spark, data_dir))
    return _with_rule(test).select("passenger_id", "name", "label", "prediction")


def passenger_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and error of predicting survival for women."""
    preds = _rule_predictions(spark, data_dir)
    acc = F.avg((F.col("label") == F.col("prediction")).cast("double"))
    return preds.agg(F.count(F.lit(1)).alias("n"), acc.alias("accuracy")).select(
        "n", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error")
    )


def passenger_rule_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out passengers with the rule's prediction; wrong ones first."""
    preds = _rule_predictions(spark, data_dir)
    flagged = preds.withColumn("flag", mismatch_flag("label", "prediction", as_integer=True))
    return flagged.select("passenger_id", "name", "label", "prediction", "flag").orderBy(
        F.col("flag").desc(), F.col("passenger_id").asc()
    )


# ---- trees on all rows --------------------------------------------------------

def _fit_and_score_all(frame: DataFrame, features: list[str]) -> JobResult:
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(frame)
    model = _tree().setFeaturesCol("features").setLabelCol("label").fit(assembled)
    scored = model.transform(assembled).select("passenger_id", "label", "prediction")
    report = accuracy_report(scored)
    report["majority_share"] = majority_share(frame)
    report["tree"] = model.toDebugString
    return JobResult(scored, report)


def run_passenger_tree_without_nulls(spark: SparkSession, data_dir: str) -> JobResult:
    rows = drop_incomplete(passengers(spark, data_dir), SMALL_NUMERIC)
    return _fit_and_score_all(rows, SMALL_NUMERIC)


def passenger_tree_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree on passengers with complete class, siblings and parents, scored on
    its own training rows; accuracy and error are logged."""
    return run_passenger_tree_without_nulls(spark, data_dir).logged("passenger_tree_without_nulls")


def run_passenger_tree_default_fill(spark: SparkSession, data_dir: str) -> JobResult:
    rows = fill_defaults(passengers(spark, data_dir), PASSENGER_DEFAULTS)
    return _fit_and_score_all(rows, SMALL_NUMERIC)


def passenger_tree_default_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree after filling missing values with fixed defaults, scored on all rows."""
    return run_passenger_tree_default_fill(spark, data_dir).logged("passenger_tree_default_fill")


def run_passenger_tree_mean_impute(spark: SparkSession, data_dir: str) -> JobResult:
    p = passengers(spark, data_dir)
    filled = _imputer(SMALL_NUMERIC).fit(p).transform(p)
    return _fit_and_score_all(filled, [f"{c}_imputed" for c in SMALL_NUMERIC])


def passenger_tree_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree after filling missing values with their means over all passengers."""
    return run_passenger_tree_mean_impute(spark, data_dir).logged("passenger_tree_mean_impute")


# ---- held-out pipelines --------------------------------------------------------

def run_passenger_model_comparison(spark: SparkSession, data_dir: str, models=None) -> JobResult:
    """Fit every held-out pipeline on the same training rows and count its hits and
    errors on the same test rows, beside the fixed rule.

    The split is held in memory for all fits; each model returns four counts."""
    shared_root(spark)
    models = models or {
        "passenger_holdout_tree": tabular_pipeline(_tree(), SMALL_NUMERIC),
        "passenger_categorical_tree": tabular_pipeline(_tree(), SMALL_NUMERIC, CATEGORICAL),
        "passenger_staged_tree": _staged_tree(),
        "passenger_scaled_tree": _expanded(_tree(), expand_degree=None),
        "passenger_polynomial_tree": _expanded(_tree()),
        "passenger_pca_tree": _expanded(_tree(), pca_k=15),
        "passenger_pca_logistic": _expanded(LogisticRegression(), pca_k=15),
        "passenger_text_tree": _text_pipeline(_tree()),
        "passenger_random_forest": _text_pipeline(_forest()),
    }
    frame = split_passengers(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        training, test = _training(frame), _test(frame)
        outcome = lambda label, prediction: F.count_if((F.col("label") == label) & (F.col("prediction") == prediction))

        def counted(scored: DataFrame) -> tuple:
            return tuple(scored.agg(F.count("*"), outcome(1, 1), outcome(0, 1), outcome(0, 0), outcome(1, 0)).first())

        rows = [("passenger_rule_accuracy", *counted(_with_rule(test)))]
        rows += [(name, *counted(tp.pipeline.fit(training).transform(test))) for name, tp in models.items()]
    finally:
        frame.unpersist()
    counts = spark.createDataFrame(rows, "model string, n bigint, true_positives bigint, false_positives bigint, "
                                         "true_negatives bigint, false_negatives bigint")
    accuracy = F.try_divide(F.col("true_positives") + F.col("true_negatives"), "n")
    return JobResult(counts.withColumn("accuracy", accuracy).withColumn("error", 1 - F.col("accuracy")).orderBy("error", "model"))


def passenger_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and errors of all held-out passenger models, the best first."""
    return run_passenger_model_comparison(spark, data_dir).frame


def _expanded(classifier, expand_degree: int | None = 2, pca_k: int | None = None):
    return tabular_pipeline(classifier, NUMERIC, CATEGORICAL, drop=["sex"], expand_degree=expand_degree, scale=True, pca_k=pca_k)


def _holdout(spark: SparkSession, data_dir: str, tp, extra_cols=()) -> JobResult:
    shared_root(spark)
    frame = split_passengers(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = tp.pipeline.fit(_training(frame))
        test = _test(frame)
        scored = stored(model.transform(test).select("passenger_id", "label", "prediction", *extra_cols), "scored")
        report = accuracy_report(scored)
        report["test_majority_share"] = majority_share(test)
        report["model"] = model
    finally:
        frame.unpersist()
    return JobResult(scored, report)


def run_passenger_holdout_tree(spark: SparkSession, data_dir: str) -> JobResult:
    return _holdout(spark, data_dir, tabular_pipeline(_tree(), SMALL_NUMERIC))


def passenger_holdout_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-imputed tree on class, siblings and parents, fitted on the
    training split and scored on held-out passengers."""
    return run_passenger_holdout_tree(spark, data_dir).logged("passenger_holdout_tree")


def run_passenger_categorical_tree(spark: SparkSession, data_dir: str) -> JobResult:
    return _holdout(spark, data_dir, tabular_pipeline(_tree(), SMALL_NUMERIC, CATEGORICAL))


def passenger_categorical_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out tree with indexed sex and port added."""
    return run_passenger_categorical_tree(spark, data_dir).logged("passenger_categorical_tree")


def _staged_tree():
    return tabular_pipeline(_tree(), NUMERIC, CATEGORICAL, drop=["sex"])


def save_survival_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the seven-feature pipeline on the training passengers and save it."""
    shared_root(spark)
    frame = _training(split_passengers(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _staged_tree().pipeline.fit(frame).write().overwrite().save(path)
    finally:
        frame.unpersist()


def held_out_rows(raw: DataFrame) -> DataFrame:
    """Arriving passengers that no model was fitted on, with model-ready types and
    without their survival."""
    return _test(key_split(typed_passengers(raw).drop("label"), "passenger_id", seed=SEED, train_weight=0.7))


def run_passenger_staged_tree(spark: SparkSession, data_dir: str, path: str | None = None) -> JobResult:
    """Seven-feature pipeline with a custom column-dropping stage, saved and
    reloaded; the report says whether the reloaded model agrees."""
    result = _holdout(spark, data_dir, _staged_tree())
    path = path or fresh_path(spark, "passenger_staged_tree")
    result.report["model"].write().save(path)
    reloaded = PipelineModel.load(path)
    test = _test(split_passengers(spark, data_dir))
    again = reloaded.transform(test).select("passenger_id", F.col("prediction").alias("again"))
    differing = result.frame.join(again, "passenger_id").where(F.col("prediction") != F.col("again")).count()
    result.report.update(saved_to=path, reloaded_differences=differing)
    return result


def passenger_staged_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, impute, assemble and classify as one saved, reusable pipeline."""
    return run_passenger_staged_tree(spark, data_dir).logged("passenger_staged_tree")


def run_passenger_scaled_tree(spark: SparkSession, data_dir: str) -> JobResult:
    return _holdout(spark, data_dir, _expanded(_tree(), expand_degree=None))


def passenger_scaled_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-feature pipeline with min-max scaling and L1 normalisation."""
    return run_passenger_scaled_tree(spark, data_dir).logged("passenger_scaled_tree")


def run_passenger_polynomial_tree(spark: SparkSession, data_dir: str) -> JobResult:
    return _holdout(spark, data_dir, _expanded(_tree()))


def passenger_polynomial_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-two expansion of the seven features before scaling and the tree."""
    return run_passenger_polynomial_tree(spark, data_dir).logged("passenger_polynomial_tree")


def run_passenger_pca_tree(spark: SparkSession, data_dir: str, k: int = 15) -> JobResult:
    return _holdout(spark, data_dir, _expanded(_tree(), pca_k=k))


def passenger_pca_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expanded, scaled features projected on 15 components, then a tree."""
    return run_passenger_pca_tree(spark, data_dir).logged("passenger_pca_tree")


def run_passenger_pca_logistic(spark: SparkSession, data_dir: str, k: int = 15) -> JobResult:
    survival = vector_to_array(F.col("probability"))[1].alias("probability")
    return _holdout(spark, data_dir, _expanded(LogisticRegression(), pca_k=k), extra_cols=[survival])


def passenger_pca_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-component pipeline with unregularised logistic regression;
    includes the predicted probability of survival."""
    return run_passenger_pca_logistic(spark, data_dir).logged("passenger_pca_logistic")


def _text_pipeline(classifier, num_features: int = 1000, k: int = 100):
    return tabular_pipeline(
        classifier, NUMERIC, CATEGORICAL, drop=["sex"], expand_degree=2,
        text_col="name", text_features=num_features, scale=True, pca_k=k,
    )


def run_passenger_text_tree(spark: SparkSession, data_dir: str) -> JobResult:
    return _holdout(spark, data_dir, _text_pipeline(_tree()))


def passenger_text_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """35 polynomial plus 1,000 hashed name features, scaled, normalised,
    projected on 100 components and classified by a tree."""
    return run_passenger_text_tree(spark, data_dir).logged("passenger_text_tree")


def _forest(trees: int = 200, depth: int = 20) -> PartedForestClassifier:
    """Bagged trees with a fixed seed.  Deep trees are grown with node ids
    cached beside the rows (no re-descent of every tree per level), and the
    cached ids checkpointed every 10 levels to cut their lineage.  Every
    running task holds the statistics of a whole batch of nodes, so batches
    stay small enough for all tasks of an executor."""
    return PartedForestClassifier(numTrees=trees, maxDepth=depth, seed=SEED, cacheNodeIds=True,
                                  maxMemoryInMB=256, checkpointInterval=10)


def run_passenger_random_forest(spark: SparkSession, data_dir: str) -> JobResult:
    return _holdout(spark, data_dir, _text_pipeline(_forest()))


def passenger_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text-and-tabular pipeline with a forest of 200 trees of depth 20."""
    return run_passenger_random_forest(spark, data_dir).logged("passenger_random_forest")


def run_passenger_cross_validation(
    spark: SparkSession, data_dir: str, hash_sizes=(100, 1000), components=(10, 100), folds: int = 3,
    path: str | None = None,
) -> JobResult:
    """Three-fold key-based cross-validation of the forest pipeline over hash
    size x component count; the best setting (first in grid order on ties)
    is refitted on all training rows and scored on the test rows."""
    forest = _forest()
    tp = _text_pipeline(forest)
    grid = (
        ParamGridBuilder()
        .addGrid(tp.hashing.numFeatures, list(hash_sizes))
        .addGrid(tp.pca.k, list(components))
        .build()
    )
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    cv = CrossValidator(estimator=tp.pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="fold", seed=SEED)
    frame = key_fold(split_passengers(spark, data_dir), "passenger_id", folds)
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Forests that are grown in parts keep the cluster busy one by one; side by side
        # they would only need more memory.
        whole = forest.trees_per_part(frame.count()) == forest.getNumTrees()
        model = cv.setParallelism(4 if whole else 1).fit(_training(frame))
        metrics = list(model.avgMetrics)
        best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
        rows = [
            (int(pm[tp.hashing.numFeatures]), int(pm[tp.pca.k]), float(metrics[i]), i == best)
            for i, pm in enumerate(grid)
        ]
        scored = model.bestModel.transform(_test(frame)).select("passenger_id", "label", "prediction")
        report = accuracy_report(scored)
        path = path or fresh_path(spark, "passenger_cv_best")
        model.bestModel.write().save(path)
        again = PipelineModel.load(path).transform(_test(frame)).select(
            "passenger_id", F.col("prediction").alias("again"))
        differing = scored.join(again, "passenger_id").where(F.col("prediction") != F.col("again")).count()
        report.update(saved_to=path, best=rows[best][:2], reloaded_differences=differing)
    finally:
        frame.unpersist()
    out = spark.createDataFrame(rows, "num_features int, k int, mean_accuracy double, chosen boolean")
    return JobResult(out, report)


def passenger_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated accuracy per grid setting and the chosen one."""
    return run_passenger_cross_validation(spark, data_dir).logged("passenger_cross_validation")


def passenger_survival_by_class_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, survivors and survival rate per (class, sex), over every
    distinct passenger; null class or sex form their own groups.  The
    descriptive baseline the classifiers are compared with."""
    prepare_session(spark)
    p = passenger_frame(read_table(spark, data_dir, "passengers"))
    return p.groupBy(F.col("pclass").cast("int").alias("pclass"), "sex").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.sum(F.col("label")).cast("bigint").alias("survivors"),
        F.avg(F.col("label")).alias("survival_rate"),
    )

# ---- reference SQL (DuckDB dialect) ----

TYPED_PASSENGERS_SQL = r"""
SELECT DISTINCT passenger_id, CAST(survived AS DOUBLE) AS label, CAST(pclass AS DOUBLE) AS pclass,
       CAST(sibsp AS DOUBLE) AS sibsp, CAST(parch AS DOUBLE) AS parch,
       CASE WHEN regexp_full_match(age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(age AS DOUBLE) END AS age,
       CAST(fare AS DOUBLE) AS fare, sex, embarked, name
FROM passengers
"""

SPLIT_PASSENGERS_SQL = f"""
SELECT *,
       CASE WHEN CAST('0x' || substr(md5('12345:' || CAST(passenger_id AS VARCHAR)), 1, 8) AS UBIGINT)
                 / 4294967296.0 < 0.7 THEN 'training' ELSE 'test' END AS split
FROM ({TYPED_PASSENGERS_SQL})
"""

PASSENGER_SPLIT_SQL = f"SELECT passenger_id, split FROM ({SPLIT_PASSENGERS_SQL})"

PASSENGER_DROP_NULLS_SQL = f"""
SELECT passenger_id, label AS survived, pclass, sibsp, parch, age FROM ({TYPED_PASSENGERS_SQL})
WHERE pclass IS NOT NULL AND sibsp IS NOT NULL AND parch IS NOT NULL AND age IS NOT NULL
  AND NOT isnan(age)
"""

PASSENGER_FILL_DEFAULTS_SQL = f"""
SELECT passenger_id, coalesce(pclass, 1.0) AS pclass, coalesce(sibsp, 0.0) AS sibsp, coalesce(parch, 0.0) AS parch
FROM ({TYPED_PASSENGERS_SQL})
"""

IMPUTED_PASSENGERS_SQL = f"""
WITH s AS ({SPLIT_PASSENGERS_SQL}),
m AS (SELECT avg(pclass) AS m_pclass, avg(sibsp) AS m_sibsp, avg(parch) AS m_parch, avg(age) AS m_age,
             avg(fare) AS m_fare
      FROM s WHERE split = 'training')
SELECT s.*, coalesce(pclass, m_pclass) AS pclass_imputed, coalesce(sibsp, m_sibsp) AS sibsp_imputed,
       coalesce(parch, m_parch) AS parch_imputed, coalesce(age, m_age) AS age_imputed,
       coalesce(fare, m_fare) AS fare_imputed
FROM s, m
"""

PASSENGER_MEAN_IMPUTE_SQL = f"""
SELECT passenger_id, pclass_imputed, sibsp_imputed, parch_imputed, age_imputed, fare_imputed
FROM ({IMPUTED_PASSENGERS_SQL})
"""

PASSENGER_CATEGORY_INDEX_SQL = f"""
WITH s AS ({SPLIT_PASSENGERS_SQL}),
sx AS (SELECT sex, row_number() OVER (ORDER BY count(*) DESC, sex) - 1 AS idx
       FROM s WHERE split = 'training' AND sex IS NOT NULL GROUP BY sex),
em AS (SELECT embarked, row_number() OVER (ORDER BY count(*) DESC, embarked) - 1 AS idx
       FROM s WHERE split = 'training' AND embarked IS NOT NULL GROUP BY embarked)
SELECT s.passenger_id,
       CAST(coalesce(sx.idx, (SELECT count(*) FROM sx)) AS DOUBLE) AS sex_index,
       CAST(coalesce(em.idx, (SELECT count(*) FROM em)) AS DOUBLE) AS embarked_index
FROM s LEFT JOIN sx ON s.sex = sx.sex LEFT JOIN em ON s.embarked = em.embarked
"""

_SCALED = ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0.5 ELSE ({c}_imputed - lo_{c}) / (hi_{c} - lo_{c}) END"
    for c in NUMERIC
)

SCALED_PASSENGERS_SQL = f"""
WITH i AS ({IMPUTED_PASSENGERS_SQL}),
r AS (SELECT {", ".join(f"min({c}_imputed) AS lo_{c}, max({c}_imputed) AS hi_{c}" for c in NUMERIC)}
      FROM i WHERE split = 'training')
SELECT i.passenger_id, [{_SCALED}] AS features FROM i, r
"""

PASSENGER_MINMAX_SCALE_SQL = SCALED_PASSENGERS_SQL

PASSENGER_L1_NORMALIZE_SQL = f"""
SELECT passenger_id,
       CASE WHEN list_sum(list_transform(features, lambda x: abs(x))) = 0 THEN features
            ELSE list_transform(features, lambda x: x / list_sum(list_transform(features, lambda y: abs(y)))) END
         AS features
FROM ({SCALED_PASSENGERS_SQL})
"""

_SEVEN = [f"{c}_imputed" for c in NUMERIC] + ["sex_index", "embarked_index"]


def _monomials(names: list[str]) -> list[str]:
    """Degree one and two monomials in the order x_k, x_j*x_k (j < k), x_k^2."""
    out = []
    for k, xk in enumerate(names):
        out.append(xk)
        out.extend(f"{names[j]} * {xk}" for j in range(k))
        out.append(f"{xk} * {xk}")
    return out


PASSENGER_POLYNOMIAL_FEATURES_SQL = f"""
WITH i AS ({IMPUTED_PASSENGERS_SQL}),
c AS ({PASSENGER_CATEGORY_INDEX_SQL})
SELECT i.passenger_id, [{", ".join(_monomials(_SEVEN))}] AS poly
FROM i JOIN c ON i.passenger_id = c.passenger_id
"""

PASSENGER_NAME_TOKENS_SQL = f"""
SELECT passenger_id,
       list_filter(list_transform(regexp_extract_all(coalesce(name, ''), '[A-Za-z0-9_]+'), lambda t: lower(t)),
                   lambda t: NOT list_contains({TITLE_WORDS!r}, t)) AS tokens
FROM ({TYPED_PASSENGERS_SQL})
"""

PASSENGER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null FROM passengers"
    for c in ("passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket",
              "fare", "cabin", "embarked")
)

_RULE_SQL = f"""
SELECT passenger_id, name, label, CASE WHEN sex = 'female' THEN 1.0 ELSE 0.0 END AS prediction
FROM ({SPLIT_PASSENGERS_SQL}) WHERE split = 'test'
"""

PASSENGER_RULE_ACCURACY_SQL = f"""
SELECT count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       1.0 - avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS error
FROM ({_RULE_SQL})
"""

PASSENGER_RULE_MISMATCHES_SQL = f"""
SELECT passenger_id, name, label, prediction,
       CASE WHEN CAST(label AS INTEGER) = CAST(prediction AS INTEGER) THEN '' ELSE 'ERROR' END AS flag
FROM ({_RULE_SQL})
ORDER BY flag DESC, passenger_id
"""

PASSENGER_SURVIVAL_BY_CLASS_AND_SEX_SQL = f"""
SELECT CAST(pclass AS INTEGER) AS pclass, sex, count(*) AS passengers, CAST(sum(label) AS BIGINT) AS survivors,
       avg(label) AS survival_rate
FROM ({TYPED_PASSENGERS_SQL})
GROUP BY 1, 2
"""
