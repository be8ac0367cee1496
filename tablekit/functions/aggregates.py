"""Custom aggregates.

``longest_string`` is a combination of built-ins for the DataFrame API.
``register_aggregate`` makes a Python function callable by name in SQL; it sees
a whole group at once.  Where partial results can be merged, write the aggregate
in Java instead (``java_aggregates``), as done there for the longest string.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def longest_string(col: str | Column) -> Column:
    """Aggregate: the non-null string with the most code points; ties go to
    the smallest by binary comparison; ``''`` when the group has none."""
    c = F.col(col) if isinstance(col, str) else col
    best = F.min_by(c, F.when(c.isNotNull(), F.struct(-F.char_length(c), c)))
    return F.coalesce(best, F.lit(""))


def register_aggregate(
    spark: SparkSession, name: str, fn: Callable[[pd.Series], object], return_type: T.DataType
) -> None:
    """Make ``fn`` (a pandas Series of one group's values -> one value)
    callable by ``name`` as an aggregate in SQL ``GROUP BY`` queries.

    It runs as a grouped pandas aggregate: each group's values arrive in one
    task as one Arrow batch, so keep groups bounded.
    """
    spark.udf.register(name, pandas_udf(fn, return_type))
