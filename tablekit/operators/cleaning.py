"""Row cleaning: repeated deliveries, strict numeric parsing, schema binding,
and missing-value handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional point and
# fraction, or a point followed by digits.  No exponent, comma, or words.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def drop_copies(df: DataFrame) -> DataFrame:
    """Collapse repeated deliveries of a row.

    For tables where rows sharing a key are exact copies: then removing
    identical rows is the same as keeping one row per key, and Spark plans it
    as a hash aggregate over the (projected) columns with a map-side partial
    step, where a per-key ``dropDuplicates`` would sort to pick text values.
    Project to the needed columns first so less is hashed and shuffled.
    """
    return df.distinct()


def strict_double(col: str | Column) -> Column:
    """Text or number to double; anything but a plain decimal becomes null.

    ``'0,9167'``, ``''``, ``'1e3'`` and ``'NaN'`` all give null, never an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def strict_integer(col: str | Column, dtype: str = "bigint") -> Column:
    """Text to integer of ``dtype``; non-integers and overflow become null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast(dtype))


_WIDENING = {
    T.ByteType: (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.ShortType: (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.IntegerType: (T.IntegerType, T.LongType, T.DoubleType),
    T.LongType: (T.LongType,),
    T.FloatType: (T.FloatType, T.DoubleType),
    T.DoubleType: (T.DoubleType,),
    T.StringType: (T.StringType,),
    T.BooleanType: (T.BooleanType,),
}


class SchemaMismatch(ValueError):
    """The table cannot be bound to the declared record type."""


def conform_schema(df: DataFrame, record: T.StructType) -> DataFrame:
    """Bind a table to a declared record type by column name.

    Names match case-insensitively.  Each column must exist and be safely
    widened to the declared type (int to bigint, float to double, ...); otherwise
    ``SchemaMismatch`` is raised.  The check reads only the schema, so it fails
    before any row is scanned.  Extra columns are dropped.
    """
    by_name = {f.name.lower(): f for f in df.schema.fields}
    exprs = []
    for field in record.fields:
        actual = by_name.get(field.name.lower())
        if actual is None:
            raise SchemaMismatch(f"column {field.name!r} is missing")
        allowed = _WIDENING.get(type(actual.dataType), (type(actual.dataType),))
        if type(field.dataType) not in allowed:
            raise SchemaMismatch(
                f"column {field.name!r} of type {actual.dataType.simpleString()} "
                f"cannot be widened to {field.dataType.simpleString()}"
            )
        exprs.append(F.col(actual.name).cast(field.dataType).alias(field.name))
    return df.select(*exprs)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns by fixed values."""
    return df.na.fill(dict(defaults))


def drop_incomplete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is null or NaN."""
    return df.na.drop(how="any", subset=list(cols))
