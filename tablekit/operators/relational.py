"""Joins and per-group selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def lookup_join(df: DataFrame, dim: DataFrame, on: Column | str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join a fact table to a dimension (class names, month names, ...).  Spark
    ships the dimension to every task if its measured size allows."""
    return df.join(dim, on, how)


def top_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, ties: bool = True
) -> DataFrame:
    """Rows holding their group's largest ``measure``; all ties kept.

    ``rank() == 1`` over the group lets Spark insert a group limit before the
    shuffle (``WindowGroupLimit``), so each map task forwards only its local
    leaders and a hot group does not send all of its rows to one task.
    Rows with a null ``measure`` never win.
    """
    order = F.col(measure).desc()
    w = Window.partitionBy(*keys).orderBy(order)
    ranking = F.rank() if ties else F.row_number()
    return (
        df.where(F.col(measure).isNotNull())
        .withColumn("_rank", ranking.over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def share_of_total(
    part: DataFrame,
    whole: DataFrame,
    keys: Sequence[str],
    measure: str,
    part_name: str = "part_total",
    whole_name: str = "whole_total",
    share_name: str = "share",
) -> DataFrame:
    """Sum ``measure`` per key on both tables, join the sums and divide.

    Both sides aggregate before the join, so the join only sees one row per key
    on each side.  Keys present on one side only are dropped.  The share is
    null when the whole is null or zero.
    """
    p = part.groupBy(*keys).agg(F.sum(measure).cast("bigint").alias(part_name))
    w = whole.groupBy(*keys).agg(F.sum(measure).cast("bigint").alias(whole_name))
    return p.join(w, list(keys), "inner").withColumn(
        share_name, F.try_divide(F.col(part_name).cast("double"), F.col(whole_name))
    )


def sorted_values(col: str) -> Column:
    """Aggregate: every value of ``col`` in the group, nulls kept, sorted
    ascending with nulls first.  Values travel inside structs because
    ``collect_list`` skips bare nulls."""
    return F.transform(
        F.sort_array(F.collect_list(F.struct(F.col(col).alias("v")))), lambda s: s["v"]
    )


def cogroup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_value: str,
    right_value: str,
    key_name: str = "key",
    left_name: str = "left_values",
    right_name: str = "right_values",
) -> DataFrame:
    """One row per key found on either side, with each side's values gathered
    into a sorted list (nulls kept); a side without rows gives ``[]``.

    Each side is aggregated per key first, so the full outer join matches at
    most one row per side and key.
    """
    lg = left.groupBy(F.col(left_key).alias(key_name)).agg(sorted_values(left_value).alias(left_name))
    rg = right.groupBy(F.col(right_key).alias(key_name)).agg(sorted_values(right_value).alias(right_name))
    joined = lg.join(rg, lg[key_name].eqNullSafe(rg[key_name]), "full_outer")
    empty = F.array().cast(lg.schema[left_name].dataType)
    empty_r = F.array().cast(rg.schema[right_name].dataType)
    return joined.select(
        F.coalesce(lg[key_name], rg[key_name]).alias(key_name),
        F.coalesce(lg[left_name], empty).alias(left_name),
        F.coalesce(rg[right_name], empty_r).alias(right_name),
    )


def parity(col: str | Column) -> Column:
    """0 for even, 1 for odd (negative odd values too); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(c, F.lit(2)).cast("int")


def sql_over_views(spark, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view under its name and
    run ``sql`` over them (derived tables and subqueries included)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
