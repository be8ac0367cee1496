"""Running totals kept current while files keep arriving in a folder.

Each job reads the folder as a file stream with a declared schema, counts a
re-delivered key once however late it arrives, and rewrites its output
table with the complete totals after every batch.  Stopping and restarting
with the same checkpoint folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.operators.versions import read_current
from tablekit.plans.passengers import held_out_rows
from tablekit.runtime import fresh_path, prepare_session
from tablekit.streaming.file_totals import TotalsStream, run_until_caught_up, use_rocksdb_state
from tablekit.streaming.scoring import start_scoring

STATE_NAMES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("count", T.IntegerType()),
])

PASSENGERS_SCHEMA = ("passenger_id BIGINT, survived INT, pclass INT, name STRING, sex STRING, age STRING, sibsp INT, parch INT, "
                     "ticket STRING, fare DOUBLE, cabin STRING, embarked STRING")

COMMITS_SCHEMA = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("skill", T.StringType()),
    T.StructField("lines", T.IntegerType()),
])


def _job(spark: SparkSession, source_dir: str, output_path: str | None, checkpoint_path: str | None,
         schema: T.StructType, label: str, max_files: int | None) -> TotalsStream:
    prepare_session(spark)
    use_rocksdb_state(spark)
    base = fresh_path(spark, label)
    return TotalsStream(
        source_dir=source_dir,
        schema=schema,
        output_path=output_path or f"{base}/totals",
        checkpoint_path=checkpoint_path or f"{base}/checkpoint",
        max_files_per_batch=max_files,
    )


def births_by_year_stream(
    spark: SparkSession, source_dir: str, output_path: str | None = None,
    checkpoint_path: str | None = None, max_files_per_batch: int | None = None,
) -> DataFrame:
    """Catch up on the name count files in ``source_dir`` and return the
    births per state and year (rows sharing an id count once)."""
    job = _job(spark, source_dir, output_path, checkpoint_path, STATE_NAMES_SCHEMA, "births_stream", max_files_per_batch)
    run_until_caught_up(
        spark, job, ["id"], ["state", "year"],
        [F.sum(F.col("count").cast("bigint")).alias("births")],
        where=F.col("year").isNotNull(),
    )
    return read_current(spark, job.output_path)


def commit_totals_stream(
    spark: SparkSession, source_dir: str, output_path: str | None = None,
    checkpoint_path: str | None = None, max_files_per_batch: int | None = None,
) -> DataFrame:
    """Catch up on the commit files in ``source_dir`` and return lines and
    distinct commits per author (a re-delivered commit_id counts once)."""
    job = _job(spark, source_dir, output_path, checkpoint_path, COMMITS_SCHEMA, "commits_stream", max_files_per_batch)
    run_until_caught_up(
        spark, job, ["commit_id"], ["author"],
        [F.sum(F.col("lines").cast("bigint")).alias("total_lines"), F.count(F.lit(1)).alias("n_commits")],
    )
    return read_current(spark, job.output_path)


def passenger_scoring_stream(
    spark: SparkSession, source_dir: str, model_path: str, output_path: str, checkpoint_path: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Catch up on the passenger files in ``source_dir`` and return the scores of all
    held-out passengers so far: the saved model's ``prediction`` and ``probability``
    of survival, once per passenger."""
    query = start_scoring(
        prepare_session(spark), source_dir, T.StructType.fromDDL(PASSENGERS_SCHEMA), model_path, "passenger_id", held_out_rows,
        ["passenger_id", "prediction", vector_to_array("probability")[1].alias("probability")],
        output_path, checkpoint_path, max_files_per_batch, available_now=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return spark.read.parquet(output_path)
