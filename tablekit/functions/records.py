"""User code over typed records, for reshaping that Spark expressions cannot
state.  Prefer column expressions (``select``/``where``) whenever they can:
they stay in generated code and let filters reach the scan."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def map_records(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str
) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df`` as a pandas frame; ``fn``
    may filter and reshape rows and must return columns matching ``schema``.

    Batches stream through each task (``mapInPandas``), so memory per task is
    bounded by the batch size, not by the partition or any key group.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)
