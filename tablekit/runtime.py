"""Session-level helpers shared by every job.

Jobs receive a session they did not build, so each one sets the options it
relies on here instead of assuming them.  Output folders live under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``); only when that
setting is absent (a laptop, a unit test) is a fresh local folder made and
registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Turn on adaptive execution, which re-plans joins and partition counts
    from runtime statistics (broadcast only when the measured side is small,
    split skewed shuffle partitions)."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    Read from ``spark.checkpoint.dir`` (and registered as the context's
    checkpoint folder if it is not yet), else the context's checkpoint
    folder.  With neither set, a local master gets a fresh local folder; any
    other master raises, because its executors would not see such a folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablekit-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared root, unique per call.
    What is written there is scratch: it goes when the application ends."""
    folder = f"{shared_root(spark)}/tablekit/{label}-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return f"{folder}/data"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared scratch folder and read it back: later
    steps start from the written rows, whichever executors are lost."""
    path = fresh_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow every JVM charset (such as windows-1251) in CSV and JSON options."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is absent),
    through the Hadoop file system API, so any cluster file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_data_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files (not ``_SUCCESS`` or hidden files) under ``path``, recursively."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        if not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(p.toString())
    return sorted(out)
