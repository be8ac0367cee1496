"""Access to the raw tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "state_names",
    "national_names",
    "state_name_lines",
    "passengers",
    "animals",
    "animal_classes",
    "edible_animals",
    "battle_points",
    "developers",
    "commits",
    "salary_lines",
    "readings",
)

# The sixteen animal traits, in table order.
ANIMAL_TRAITS = (
    "hair", "feathers", "eggs", "milk", "airborne", "aquatic", "predator", "toothed",
    "backbone", "breathes", "venomous", "fins", "legs", "tail", "domestic", "catsize",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table.  Projections and filters applied later reach the
    Parquet reader, so only the needed columns and row groups are read."""
    return spark.read.parquet(table_path(data_dir, name))
