"""Scalar functions, usable from the DataFrame API and by name in SQL."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def register_between(spark: SparkSession, name: str, lo: int, hi: int) -> None:
    """Register ``name(y INT) -> BOOLEAN``, true when ``lo <= y <= hi``.

    It is a SQL function, not a Python one: Spark inlines its body into the
    plan, so it stays inside generated code and can be pushed to the scan.
    Callable in SQL text, ``selectExpr`` and ``F.call_function``.
    """
    if not _IDENT.match(name):
        raise ValueError(f"invalid function name {name!r}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(y INT) RETURNS BOOLEAN "
        f"RETURN y BETWEEN {int(lo)} AND {int(hi)}"
    )


def in_range(col: str | Column, lo: int, hi: int) -> Column:
    """True when ``lo <= col <= hi`` (both inclusive); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(lo, hi)


def mismatch_flag(actual: str | Column, predicted: str | Column, as_integer: bool = False) -> Column:
    """``'ERROR'`` where the two values differ, ``''`` where they agree.

    With ``as_integer`` both sides are truncated to integers before the
    comparison (labels and predictions held as doubles).
    """
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    if as_integer:
        a, p = a.cast("int"), p.cast("int")
    return F.when(a.eqNullSafe(p), F.lit("")).otherwise(F.lit("ERROR"))
