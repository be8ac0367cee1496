"""Row counts of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.runtime import prepare_session
from tablekit.tables import RAW_TABLES, read_table


def row_counts_per_table(spark: SparkSession, data_dir: str, tables=RAW_TABLES) -> DataFrame:
    """One row per table with its row count (repeats and nulls included).
    Parquet answers a bare count from file footers, without reading columns."""
    prepare_session(spark)
    counts = [
        read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t.lower()).alias("table_name"), "n_rows"
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB dialect): the row count of every raw table.
ROW_COUNTS_PER_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in RAW_TABLES
)
