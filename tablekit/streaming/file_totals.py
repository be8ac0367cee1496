"""Running totals over a folder of arriving Parquet files.

A file stream with a declared schema feeds a streaming de-duplication on the
delivery key (so a row delivered again, in any later batch, counts once) and
a streaming aggregation per group.  Both keep their state in Spark's state
store under the checkpoint folder; after a stop, restarting with the same
checkpoint resumes from the last committed batch, with no loss and no double
counting.  Every batch publishes the complete current totals as a new version of
the output table, so readers (``versions.read_current``) find whole totals at any
time, and replaying a batch after a failure is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablekit.operators.versions import Publisher


@dataclass(frozen=True)
class TotalsStream:
    """Where a running-totals job reads, keeps its progress and writes."""

    source_dir: str
    schema: T.StructType
    output_path: str
    checkpoint_path: str
    max_files_per_batch: int | None = None


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to local disk instead of
    holding every key on the heap.  Must be set before a query's first run."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def start_totals(
    spark: SparkSession,
    job: TotalsStream,
    dedup_keys: Sequence[str],
    group_keys: Sequence[str],
    aggregates: Sequence[Column],
    where: Column | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the running-totals query and return its handle.

    With ``available_now`` the query processes every file present at start
    (in batches of ``max_files_per_batch``) and then stops by itself, the
    form for scheduled catch-up runs; otherwise it keeps running.

    ``where`` filters rows before de-duplication (copies of a delivery are
    identical, so they pass or fail together), which keeps the state to the
    rows that matter.  A continuously running query serves as a service
    (``awaitTermination()``); ``run_until_caught_up`` runs one catch-up pass.
    """
    reader = spark.readStream.schema(job.schema).option("recursiveFileLookup", "true")
    if job.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", job.max_files_per_batch)
    rows = reader.parquet(job.source_dir)
    if where is not None:
        rows = rows.where(where)
    rows = rows.dropDuplicates(list(dedup_keys))
    totals = rows.groupBy(*group_keys).agg(*aggregates)
    output = Publisher(job.output_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        output.publish(batch)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", job.checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(
    spark: SparkSession,
    job: TotalsStream,
    dedup_keys: Sequence[str],
    group_keys: Sequence[str],
    aggregates: Sequence[Column],
    where: Column | None = None,
) -> None:
    """Process every file present now, then stop."""
    q = start_totals(spark, job, dedup_keys, group_keys, aggregates, where, available_now=True)
    try:
        q.awaitTermination()
    finally:
        q.stop()
