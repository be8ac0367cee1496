"""Set algebra over single columns, with null treated as an ordinary value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _values(df: DataFrame, col: str, name: str) -> DataFrame:
    return df.select(F.col(col).alias(name))


def union_distinct(a: DataFrame, a_col: str, b: DataFrame, b_col: str, name: str) -> DataFrame:
    """Distinct values found in either column."""
    return _values(a, a_col, name).union(_values(b, b_col, name)).distinct()


def intersect_distinct(a: DataFrame, a_col: str, b: DataFrame, b_col: str, name: str) -> DataFrame:
    """Distinct values found in both columns (null equals null).  Repeats in
    ``b`` go before the columns meet, so the join holds each value once."""
    return _values(a, a_col, name).intersect(_values(b, b_col, name).distinct())


def except_distinct(a: DataFrame, a_col: str, b: DataFrame, b_col: str, name: str) -> DataFrame:
    """Distinct values of ``a`` absent from ``b`` (null equals null).  Repeats in
    ``b`` go before the columns meet, so the join holds each value once."""
    return _values(a, a_col, name).subtract(_values(b, b_col, name).distinct())


def distinct_pairs(a: DataFrame, a_col: str, a_name: str, b: DataFrame, b_col: str, b_name: str) -> DataFrame:
    """Every pairing of a distinct value of ``a`` with one of ``b``.

    The output is the product of the two distinct counts by definition.  Both
    sides are reduced to distinct values first.
    """
    return _values(a, a_col, a_name).distinct().crossJoin(_values(b, b_col, b_name).distinct())
