"""Keyed upsert of deliveries into a table that is kept in buckets of keys.

A delivery only rewrites the buckets that its keys fall into.  Each merge writes
these to a folder of its own and then one small record that says where every
bucket is now.  Readers take the newest record, so they see a whole table at any
time, and what a failed merge leaves behind is never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _file_system(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _record(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and content of the newest record; 0 and no buckets for a new table."""
    path, fs = _file_system(spark, f"{root}/records")
    numbers = [int(s.getPath().getName()) for s in fs.listStatus(path)] if fs.exists(path) else []
    if not numbers:
        return 0, {"buckets": None, "folders": {}}
    stream = fs.open(_file_system(spark, f"{root}/records/{max(numbers)}")[0])
    try:
        return max(numbers), json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _commit(spark: SparkSession, root: str, number: int, record: dict) -> None:
    """Write a record under a number that is still free.  It appears whole, by a rename."""
    draft, fs = _file_system(spark, f"{root}/drafts/{uuid.uuid4().hex}")
    final, _ = _file_system(spark, f"{root}/records/{number}")
    stream = fs.create(draft, False)
    stream.write(json.dumps(record).encode())
    stream.close()
    fs.mkdirs(final.getParent())
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another merge into {root} came first; merge again")


def read_merged(spark: SparkSession, root: str) -> DataFrame | None:
    """The table at ``root``, or None if nothing was merged yet."""
    _, record = _record(spark, root)
    return _read(spark, root, record, record["folders"]) if record["folders"] else None


def _read(spark: SparkSession, root: str, record: dict, buckets: Sequence[str]) -> DataFrame:
    return spark.read.schema(record["schema"]).parquet(*(f"{root}/{record['folders'][b]}" for b in buckets))


def _latest(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """One row per key with its ``_bucket``, a delivered one if there is any.

    One shuffle serves both the choice and the write: the rows of a key meet in
    a quarter of its bucket, and that is written where it is.
    """
    quarter = F.pmod(F.xxhash64(*keys), F.lit(4 * buckets)).cast("int")
    row = F.struct(*[c for c in rows.columns if c != "_delivered"])
    latest = rows.withColumn("_quarter", quarter).repartition("_quarter").groupBy("_quarter", *keys).agg(
        F.max_by(row, "_delivered").alias("_row"))
    return latest.select("_row.*", (F.col("_quarter") % buckets).alias("_bucket"))


def merge_by_key(spark: SparkSession, root: str, delivery: DataFrame, keys: Sequence[str], buckets: int = 64) -> list[int]:
    """Upsert ``delivery`` into the table at ``root`` by ``keys``; returns the
    buckets that were rewritten.

    A delivered key replaces the stored row; new keys are inserted; stored
    keys not in the delivery stay.  Repeated keys inside a delivery are
    copies and collapse to one row.  Merging the same delivery twice yields
    the same rows.  The first merge fixes the number of ``buckets``: choose it so
    that one of them is quickly rewritten.  A bucket may fill many files.
    """
    keys = list(keys)
    number, record = _record(spark, root)
    buckets = record["buckets"] or buckets
    in_bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    rows = delivery.withColumn("_delivered", F.lit(True))
    touched = sorted(r[0] for r in delivery.select(in_bucket).distinct().collect())  # no more than there are buckets
    stored = [str(b) for b in touched if str(b) in record["folders"]]
    if stored:
        current = _read(spark, root, record, stored).withColumn("_delivered", F.lit(False))
        rows = current.unionByName(rows.select(*current.columns))
    if touched:
        folder = f"parts/{uuid.uuid4().hex}"
        _latest(rows, keys, buckets).write.partitionBy("_bucket").parquet(f"{root}/{folder}")
        _commit(spark, root, number + 1, {
            "buckets": buckets, "schema": record.get("schema") or delivery.schema.toDDL(),
            "folders": record["folders"] | {str(b): f"{folder}/_bucket={b}" for b in touched}})
    return touched
