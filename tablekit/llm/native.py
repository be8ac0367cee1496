"""Small helpers for array work inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time per row, even
    where ``use`` reads it inside a function that runs for every element."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def positions(count: Column) -> Column:
    """The array 0, 1, ... of ``count`` numbers; empty for 0 or less."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


def bigint(docs: DataFrame, name: str) -> Column:
    """A column as a 64-bit number.  One that is so already stays untouched, which
    lets Spark see that two uses of the same rows can share one shuffle."""
    return F.col(name) if dict(docs.dtypes)[name] == "bigint" else F.col(name).cast("bigint").alias(name)
