"""Scoring of arriving rows with a saved model.

Files are read as a stream with a declared schema.  A row delivered again is dropped
by its key, the saved pipeline is applied as it is, and scores are appended by
Spark's file sink, whose log says which files count.  After a stop at any moment, a
restart with the same checkpoint goes on where the log ends, without loss or repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablekit.streaming.file_totals import use_rocksdb_state


def start_scoring(
    spark: SparkSession, source_dir: str, schema: T.StructType, model_path: str, key: str,
    prepare: Callable[[DataFrame], DataFrame], scores: list[str | Column], output_path: str, checkpoint_path: str,
    max_files_per_batch: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Start scoring and return the query's handle.

    ``prepare`` turns raw rows into the rows that the model was fitted on; it may
    drop rows.  Read the scores with ``spark.read.parquet(output_path)``.  With
    ``available_now`` the query stops by itself once all present files are scored.
    The keys seen so far are kept in the state store, spread over all tasks.
    """
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    rows = prepare(reader.parquet(source_dir)).dropDuplicates([key])
    scored = PipelineModel.load(model_path).transform(rows).select(*scores)
    writer = scored.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
