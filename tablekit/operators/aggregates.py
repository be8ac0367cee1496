"""Keyed and global aggregates.

All of them are built-in Spark aggregates, so Spark splits each into a
map-side partial step and a final merge: a key holding a large share of the
rows is pre-reduced inside every task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """64-bit sum of ``col`` per key; nulls ignored, null when all are null."""
    return df.groupBy(*keys).agg(F.sum(F.col(col).cast("bigint")).alias(name))


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key, as 64-bit."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _largest_magnitude(label: str, value: str) -> Column:
    # The row minimising (-|value|, label, value): the largest magnitude,
    # ties to the smallest label, then to the smallest value (-300 before 300).
    return F.min_by(
        F.struct(F.col(label).alias(label), F.col(value).alias(value)),
        F.struct(-F.abs(F.col(value)), F.col(label), F.col(value)),
    )


def largest_magnitude(df: DataFrame, label: str, value: str) -> DataFrame:
    """One row: ``label`` and ``value`` of the row whose ``value`` has the
    largest absolute size, sign kept.  Rows with a null value are ignored;
    with no such row the result is one row of nulls."""
    best = _largest_magnitude(label, value).alias("best")
    return df.where(F.col(value).isNotNull()).agg(best).select("best.*")


def largest_magnitude_by_key(
    df: DataFrame, keys: Sequence[str], label: str, value: str
) -> DataFrame:
    """``largest_magnitude`` per key (a null key forms one group)."""
    best = _largest_magnitude(label, value).alias("best")
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(best)
        .select(*keys, "best.*")
    )


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """Count, sum, mean, population standard deviation, min and max of the
    non-null values of ``col``, in one pass.  No values: n = 0, rest null."""
    x = F.col(col)
    return df.agg(
        F.count(x).alias("n"),
        F.sum(x).cast("double").alias("total"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("stdev"),
        F.min(x).cast("double").alias("min"),
        F.max(x).cast("double").alias("max"),
    )


def drop_outliers(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Keep rows whose ``col`` lies strictly within ``k`` population standard
    deviations of the mean; rows with null ``col`` are dropped.

    Mean and deviation are computed once, by a distributed aggregate that
    Spark runs as a scalar subquery, and the filter then streams over the
    table.  A constant column keeps no rows.
    """
    stats = df.agg(F.struct(F.avg(col).alias("m"), F.stddev_pop(col).alias("s"))).scalar()
    x = F.col(col)
    return df.where(x.isNotNull() & (F.abs(x - stats["m"]) < F.lit(k) * stats["s"]))


def product_of(df: DataFrame, col: str, name: str = "product") -> DataFrame:
    """Product of the non-null values of ``col`` as double (exact to 2^53)."""
    return df.agg(F.product(F.col(col)).alias(name))


def approx_distinct_by_key(df: DataFrame, keys: Sequence[str], col: str, name: str, log_entries: int = 12) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per key, in one pass.

    Each task keeps one theta sketch per key, of up to ``2 ** log_entries`` hashes.  As
    long as a sketch has room for all values, its answer is exact; larger groups
    are off by about 1.6% at the default size.  A key whose values are all null has 0.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), log_entries))
    return df.groupBy(*keys).agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(name))


def approx_percentiles_by_key(
    df: DataFrame, keys: Sequence[str], col: str, percentages: Sequence[float],
    names: Sequence[str], accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles per key from a mergeable quantile sketch;
    ``accuracy`` 10,000 gives rank error within 0.01% of the group size."""
    p = F.percentile_approx(F.col(col), list(percentages), accuracy)
    return df.groupBy(*keys).agg(p.alias("_p")).select(
        *keys, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)]
    )


def smallest(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The ``k`` first rows by ``order``; Spark keeps a bounded top-k per task
    and merges them, with no full sort."""
    return df.orderBy(*order).limit(k)
