"""Feature preparation: key-based splits and folds, passenger columns, name
tokens and hashed term frequencies."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.learn.stages import DropColumns
from tablekit.operators.cleaning import drop_copies, strict_double

TRAINING = "training"
TEST = "test"


def key_hash_unit(key: str | Column, seed: int | str) -> Column:
    """A number in [0, 1) fixed by the key alone: the first eight hex digits
    of md5('<seed>:<key>') over 2^32.  It does not depend on partitioning or
    row order, so a split or fold made with it is reproducible anywhere."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def key_split(df: DataFrame, key: str, seed: int = 12345, train_weight: float = 0.7, name: str = "split") -> DataFrame:
    """Tag each row ``training`` (hash below ``train_weight``) or ``test``."""
    return df.withColumn(
        name, F.when(key_hash_unit(key, seed) < train_weight, F.lit(TRAINING)).otherwise(F.lit(TEST))
    )


def key_fold(df: DataFrame, key: str, folds: int, seed: str = "fold", name: str = "fold") -> DataFrame:
    """Assign each row to one of ``folds`` folds by its key."""
    return df.withColumn(name, F.floor(key_hash_unit(key, seed) * folds).cast("int"))


def fitting_layout(df: DataFrame, key: str, rows_per_partition: int = 250_000) -> DataFrame:
    """Deal rows out by ``key`` for model fitting, into a number of partitions
    that follows from the number of rows alone.

    Fitting is CPU-bound, so even a small table gets eight partitions.  Neither
    they nor their number depend on the cluster: sort the rows by ``key`` inside
    each, and seeded randomness inside a fit (bootstrap samples, quantile
    sketches) sees the same rows in the same order everywhere.
    """
    return df.repartition(8 + df.count() // rows_per_partition, key)


def passenger_frame(raw: DataFrame) -> DataFrame:
    """One row per passenger with model-ready types (see ``typed_passengers``)."""
    return drop_copies(typed_passengers(raw))


def typed_passengers(raw: DataFrame) -> DataFrame:
    """``label`` (survived), numeric columns as double (age parsed strictly:
    ``'0,9167'`` and ``''`` become null), and the text columns as given."""
    return raw.select(
        "passenger_id",
        F.col("survived").cast("double").alias("label"),
        F.col("pclass").cast("double").alias("pclass"),
        F.col("sibsp").cast("double").alias("sibsp"),
        F.col("parch").cast("double").alias("parch"),
        strict_double("age").alias("age"),
        F.col("fare").cast("double").alias("fare"),
        "sex", "embarked", "name",
    )


# Words removed from name tokens: titles and initials.
TITLE_WORDS = ["mr", "mrs", "miss", "master", "jr", "j", "c", "d"]


def name_token_stages(input_col: str = "name", output_col: str = "tokens") -> list:
    """Stages turning a text column into lower-case word tokens without
    titles.  Words are maximal runs of ASCII letters, digits and underscore
    (Java's ``\\w``); a null text gives no tokens; repeats are kept."""
    return [
        SQLTransformer(statement=f"SELECT *, coalesce(`{input_col}`, '') AS __text FROM __THIS__"),
        RegexTokenizer(inputCol="__text", outputCol="__words", pattern="\\w+", gaps=False,
                       toLowercase=False, minTokenLength=1),
        SQLTransformer(statement="SELECT *, transform(__words, w -> lower(w)) AS __lower_words FROM __THIS__"),
        StopWordsRemover(inputCol="__lower_words", outputCol=output_col, stopWords=TITLE_WORDS, caseSensitive=True),
        DropColumns(columns=["__text", "__words", "__lower_words"]),
    ]


def hashed_tf_stage(input_col: str = "tokens", output_col: str = "name_tf", num_features: int = 1000) -> HashingTF:
    """Term counts in ``num_features`` buckets; a term's bucket is
    MurmurHash3 (x86, 32-bit, seed 42) of its UTF-8 bytes, modulo the size."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def sparse_parts(vector_col: str) -> tuple[Column, Column]:
    """(indices, values) of the non-zero entries of a vector column.  A sparse
    vector holds both as they are; only dense ones are searched."""
    parts = F.unwrap_udt(vector_col)
    values = parts["values"]
    filled = F.filter(F.transform(values, lambda x, i: F.when(x != 0, i)), lambda i: i.isNotNull())
    return F.coalesce(parts["indices"], filled), F.when(parts["indices"].isNotNull(), values).otherwise(F.filter(values, lambda x: x != 0))
