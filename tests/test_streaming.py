"""Running totals over arriving files survive a stop and a restart without
losing or double counting rows, including re-delivered keys."""

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tablekit.operators.versions import read_current
from tablekit.plans.passengers import held_out_rows, save_survival_model
from tablekit.plans.streams import (
    COMMITS_SCHEMA, STATE_NAMES_SCHEMA, births_by_year_stream, commit_totals_stream, passenger_scoring_stream,
)


def test_commit_totals_resume_after_restart(spark):
    base = tempfile.mkdtemp(prefix="tablekit-stream-")
    src, out, ck = f"{base}/in", f"{base}/out", f"{base}/ck"
    # Made-up commit deliveries for the test.
    first = [(1, "ivan", "Java", 10), (2, "ivan", "Java", -3), (3, "Petr ", None, None)]
    second = [(2, "ivan", "Java", -3), (4, "petr", "Go", 5), (1, "ivan", "Java", 10)]
    spark.createDataFrame(first, COMMITS_SCHEMA).coalesce(1).write.parquet(f"{src}/a")
    commit_totals_stream(spark, src, out, ck, 1)
    spark.createDataFrame(second, COMMITS_SCHEMA).coalesce(1).write.parquet(f"{src}/b")
    res = {r["author"]: (r["total_lines"], r["n_commits"]) for r in commit_totals_stream(spark, src, out, ck, 1).collect()}
    assert res == {"ivan": (7, 2), "Petr ": (None, 1), "petr": (5, 1)}


def test_births_stream_equals_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="tablekit-stream-")
    table = spark.read.parquet(f"{sf001}/state_names.parquet")
    early = table.where("year < 1950")
    late = table.where("year >= 1950").unionByName(table.where("year < 1900"))
    early.repartition(3).write.parquet(f"{base}/in/w1")
    births_by_year_stream(spark, f"{base}/in", f"{base}/out", f"{base}/ck", 2)
    late.repartition(3).write.parquet(f"{base}/in/w2")
    got = births_by_year_stream(spark, f"{base}/in", f"{base}/out", f"{base}/ck", 2)
    batch = (table.distinct().where("year IS NOT NULL").groupBy("state", "year")
             .agg(F.sum(F.col("count").cast("bigint")).alias("births")))
    assert sorted(tuple(r) for r in got.select("state", "year", "births").collect()) == \
        sorted(tuple(r) for r in batch.collect())
    assert set(STATE_NAMES_SCHEMA.fieldNames()) == set(table.columns)


def test_scores_survive_a_stop_in_the_middle_of_a_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="tablekit-stream-")
    source, model, out, checkpoint = (f"{base}/{n}" for n in ("in", "model", "out", "checkpoint"))
    save_survival_model(spark, sf001, model)
    table = spark.read.parquet(f"{sf001}/passengers.parquet")
    table.where("passenger_id % 3 = 0").repartition(3).write.parquet(f"{source}/a")
    passenger_scoring_stream(spark, source, model, out, checkpoint, 1)
    # The last batch never got to its commit, as if the driver had died: its scores are
    # written, but the log of finished batches lacks it.  These logs are the test's own.
    last = max((p for p in os.listdir(f"{checkpoint}/commits") if p.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    table.where("passenger_id % 3 > 0 OR passenger_id % 5 = 0").repartition(3).write.parquet(f"{source}/b")
    scores = passenger_scoring_stream(spark, source, model, out, checkpoint, 2)

    at_once = PipelineModel.load(model).transform(held_out_rows(table).dropDuplicates(["passenger_id"]))
    expected = at_once.select("passenger_id", "prediction", vector_to_array("probability")[1]).collect()
    assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, expected))
    assert all((r.prediction == 1) == (r.probability > 0.5) for r in scores.where("probability <> 0.5").collect())


def test_readers_find_whole_totals_while_a_batch_is_published(spark):
    base = tempfile.mkdtemp(prefix="tablekit-stream-")
    spark.createDataFrame([(1, "ann", "Go", 5)], COMMITS_SCHEMA).write.parquet(f"{base}/in/a")
    commit_totals_stream(spark, f"{base}/in", f"{base}/out", f"{base}/ck")
    # A batch that is being written, or that never finished.
    spark.range(9).write.parquet(f"{base}/out/v000099")
    assert [r.total_lines for r in read_current(spark, f"{base}/out").collect()] == [5]
    spark.createDataFrame([(2, "ann", "Go", 2)], COMMITS_SCHEMA).write.parquet(f"{base}/in/b")
    assert [r.total_lines for r in commit_totals_stream(spark, f"{base}/in", f"{base}/out", f"{base}/ck").collect()] == [7]
