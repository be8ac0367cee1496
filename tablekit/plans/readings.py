"""Jobs over numeric readings (reading_id, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import aggregates as agg
from tablekit.runtime import prepare_session
from tablekit.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "readings")


def reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, population deviation, min and max, in one pass."""
    return agg.summary_stats(_readings(spark, data_dir), "value")


def readings_without_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Readings within ``k`` population deviations of the mean (one round)."""
    return agg.drop_outliers(_readings(spark, data_dir), "value", k).select("reading_id", "value")


def smallest_readings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` smallest readings, ties by reading id, ascending."""
    rows = _readings(spark, data_dir).where(F.col("value").isNotNull()).select("reading_id", "value")
    return agg.smallest(rows, k, [F.col("value").asc(), F.col("reading_id").asc()])


# ---- reference SQL (DuckDB dialect) ----

READING_STATS_SQL = """
SELECT count(value) AS n, sum(value) AS total, avg(value) AS mean, stddev_pop(value) AS stdev,
       min(value) AS min, max(value) AS max
FROM readings
"""

READINGS_WITHOUT_OUTLIERS_SQL = """
SELECT r.reading_id, r.value
FROM readings r, (SELECT avg(value) AS m, stddev_pop(value) AS s FROM readings) st
WHERE r.value IS NOT NULL AND abs(r.value - st.m) < 3 * st.s
"""

SMALLEST_READINGS_SQL = """
SELECT reading_id, value FROM readings WHERE value IS NOT NULL ORDER BY value, reading_id LIMIT 10
"""
