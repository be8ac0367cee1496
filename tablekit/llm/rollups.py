"""Token totals by source, language and tokenizer version, kept up to date by
signed changes.

A change adds a document (sign 1) or takes one away (sign -1); a revised
document is both: its old text away, its new text added.  Each batch of changes
is summed to a few rows of differences, and the totals are the sums of these
rows, so no batch reads documents of another.

A batch writes its differences to a folder of its own and is then committed by
one small record that names this folder.  There is one record per batch name, so
a batch counts once however often it is run, and what a failed run left behind
never counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.tokens import slices, worker_encoder

KEYS = ["source", "lang", "tokenizer"]
DIFFERENCES = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def _file_system(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, root: str) -> dict[str, str]:
    """The committed batches and the folder that each one's differences are in."""
    path, fs = _file_system(spark, f"{root}/commits")
    if not fs.exists(path):
        return {}
    found = {}
    for status in fs.listStatus(path):
        stream = fs.open(status.getPath())
        try:
            found[status.getPath().getName()] = stream.readUTF()
        finally:
            stream.close()
    return found


def differences(changes: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """The change of every total that ``changes`` (``sign``, ``text``,
    ``source``, ``lang``) makes.  Null texts have no tokens; null sources and
    languages are groups like any other; a null sign changes nothing."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch):
                tokens = pa.array([len(ids) // 4 for ids in encoder.encode(part["text"].to_pylist())], pa.int64())
                yield pa.RecordBatch.from_arrays([part["sign"], part["source"], part["lang"], tokens],
                                                 names=["sign", "source", "lang", "tokens"])

    rows = changes.where("sign IS NOT NULL").select(F.col("sign").cast("int"), "text", "source", "lang").mapInArrow(
        counted, "sign int, source string, lang string, tokens bigint")
    return rows.groupBy("source", "lang", F.lit(version).alias("tokenizer")).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


def apply_batch(spark: SparkSession, root: str, batch: str, changes: DataFrame, tokenizer_file: str,
                version: str) -> bool:
    """Add a batch of changes to the totals at ``root``; False if it was
    committed before.  ``batch`` is a name of letters, digits, ``-`` and ``_``."""
    if not batch.replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"not a batch name: {batch!r}")
    if batch in committed(spark, root):
        return False
    folder = uuid.uuid4().hex
    differences(changes, tokenizer_file, version).write.parquet(f"{root}/differences/{folder}")
    return _commit(spark, root, batch, folder)


def _commit(spark: SparkSession, root: str, batch: str, folder: str) -> bool:
    """Record the folder of a batch.  The record appears whole, by a rename that
    gives way to one that is there already."""
    record, fs = _file_system(spark, f"{root}/commits/{batch}")
    draft, _ = _file_system(spark, f"{root}/drafts/{folder}")
    stream = fs.create(draft, False)
    stream.writeUTF(folder)
    stream.close()
    fs.mkdirs(record.getParent())
    return not fs.exists(record) and fs.rename(draft, record)


def totals(spark: SparkSession, root: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` over all
    committed batches; groups without documents left are gone."""
    folders = [f"{root}/differences/{folder}" for folder in committed(spark, root).values()]
    rows = spark.read.schema(DIFFERENCES).parquet(*folders) if folders else spark.createDataFrame([], DIFFERENCES)
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents <> 0 OR tokens <> 0")
