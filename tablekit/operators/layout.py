"""Table layout: file counts, balanced files, bucket folders, skew reports and
in-memory reuse."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def compact_table(df: DataFrame, path: str, max_files: int) -> DataFrame:
    """Write ``df`` as Parquet into at most ``max_files`` files.

    ``coalesce`` merges input partitions without a shuffle.  It also narrows
    the stage that produces the rows to ``max_files`` tasks, so use it on
    already materialised tables; for balanced files prefer ``rebalance_table``.
    Returns the written table.
    """
    df.coalesce(max_files).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def rebalance_table(df: DataFrame, path: str, files: int) -> DataFrame:
    """Write ``df`` as Parquet into ``files`` files of near-equal row counts.

    Round-robin repartitioning deals rows out evenly whatever the key
    distribution, so a hot key cannot make one file large.  Returns the
    written table.
    """
    df.repartition(files).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def route_by_key(df: DataFrame, bucket: Column, path: str, name: str = "bucket") -> DataFrame:
    """Write ``df`` into one folder per value of the computed ``bucket``
    (``<path>/<name>=<value>``; null goes to Hive's default null folder).

    Every task writes its rows straight into the matching folders, so the
    routing needs no shuffle.  Returns the written table with its bucket column.
    """
    routed = df.withColumn(name, bucket)
    routed.write.mode("errorifexists").partitionBy(name).parquet(path)
    return df.sparkSession.read.schema(routed.schema).parquet(path)


def key_skew_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value and each key's share of all rows, largest first.

    The per-key counts are a partially aggregated group-by; the table total
    is a scalar subquery rather than a window over the whole table.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("share", F.col("n_rows") / total)
        .orderBy(F.col("n_rows").desc(), F.col(key).asc())
    )


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per Spark partition of ``df``, to spot uneven partitioning."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


@contextlib.contextmanager
def cached_table(
    df: DataFrame,
    name: str | None = None,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    use_sql: bool = False,
) -> Iterator[DataFrame]:
    """Keep ``df`` materialised (memory, spilling to disk) while the block
    runs, optionally as a temporary view ``name`` for SQL, then release it.

    The first action fills the cache; later queries over ``df`` or the view
    read the cached columns instead of rescanning the source.  With
    ``use_sql`` the view is cached and released by ``CACHE TABLE`` /
    ``UNCACHE TABLE`` statements (eagerly filled), as a SQL user would.
    """
    spark: SparkSession = df.sparkSession
    if use_sql:
        if not name:
            raise ValueError("use_sql needs a view name")
        df.createOrReplaceTempView(name)
        spark.sql(f"CACHE TABLE `{name}`")
        try:
            yield spark.table(name)
        finally:
            spark.sql(f"UNCACHE TABLE IF EXISTS `{name}`")
            spark.catalog.dropTempView(name)
        return
    cached = df.persist(level)
    if name:
        cached.createOrReplaceTempView(name)
    try:
        yield cached
    finally:
        if name:
            spark.catalog.dropTempView(name)
        cached.unpersist()
