"""Tables that are replaced as a whole while others read them.

Every write makes a complete new version folder ``v<NNNNNN>`` under the table's
root and then a commit record in it.  Readers take the newest version with a
record, so they find a whole table at any time, and a failed write leaves the one
before it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.runtime import list_subdirs


def _file(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _create(spark: SparkSession, path: str) -> None:
    path, fs = _file(spark, path)
    fs.create(path, True).close()


def _exists(spark: SparkSession, path: str) -> bool:
    path, fs = _file(spark, path)
    return fs.exists(path)


def _versions(spark: SparkSession, root: str) -> list[str]:
    return [n for n in list_subdirs(spark, root) if n.startswith("v") and n[1:].isdigit()]


def current_version_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None for a new table.

    Versions without a commit record are leftovers of failed writes; those have
    a note that they were begun.  If no version has a record and one has no such
    note either, it came from elsewhere and nobody can say what the table is: an error.
    """
    versions = _versions(spark, root)
    for name in reversed(versions):
        if _exists(spark, f"{root}/{name}/_committed"):
            return f"{root}/{name}"
    if not all(_exists(spark, f"{root}/_begun/{name}") for name in versions):
        raise ValueError(f"{root} has versions, but none with a commit record")
    return None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_version_path(spark, root)
    return spark.read.parquet(path) if path else None


def publish(frame: DataFrame, root: str) -> str:
    """Write ``frame`` as the table's new version and switch readers to it.
    Returns the version's path."""
    spark = frame.sparkSession
    existing = _versions(spark, root)
    name = f"v{int(existing[-1][1:]) + 1 if existing else 1:06d}"
    _create(spark, f"{root}/_begun/{name}")
    frame.write.mode("errorifexists").parquet(f"{root}/{name}")
    _create(spark, f"{root}/{name}/_committed")
    return f"{root}/{name}"


class Publisher:
    """Publishes one version after another and removes those of its own that
    readers have had time to leave: all but the last ``kept``."""

    def __init__(self, root: str, kept: int = 3):
        self._root, self._kept = root, kept
        self._made: list[str] = []

    def publish(self, frame: DataFrame) -> None:
        self._made.append(publish(frame, self._root))
        while len(self._made) > self._kept:
            path, fs = _file(frame.sparkSession, self._made.pop(0))
            fs.delete(path, True)
