"""Writers, readers and table layout: round trips and file-level laws."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablekit.operators.layout import cached_table, compact_table, key_skew_profile, partition_sizes, rebalance_table, route_by_key
from tablekit.operators.merge import _latest, merge_by_key, read_merged
from tablekit.operators.relational import parity
from tablekit.operators.versions import publish, read_current
from tablekit.plans import commits, names
from tablekit.runtime import fresh_path, list_data_files

from .helpers import multiset


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tablekit-test-")


def test_compact_writes_at_most_n_files(spark, sf001):
    src = spark.read.parquet(f"{sf001}/state_names.parquet").repartition(20)
    path = f"{scratch()}/out"
    out = compact_table(src, path, 3)
    assert len(list_data_files(spark, path, ".parquet")) <= 3
    assert multiset(out.collect()) == multiset(src.collect())


def test_rebalance_writes_even_files(spark, sf001):
    src = spark.read.parquet(f"{sf001}/state_names.parquet")
    path = f"{scratch()}/out"
    rebalance_table(src, path, 16)
    files = list_data_files(spark, path, ".parquet")
    assert len(files) == 16
    counts = [spark.read.parquet(f).count() for f in files]
    mean = sum(counts) / len(counts)
    assert all(abs(c - mean) <= 0.1 * mean for c in counts)


def test_route_by_key_one_folder_per_bucket(spark, sf001):
    src = spark.read.parquet(f"{sf001}/commits.parquet")
    path = f"{scratch()}/out"
    out = route_by_key(src, parity("lines"), path)
    folders = sorted(d for d in os.listdir(path) if d.startswith("bucket="))
    assert folders == ["bucket=0", "bucket=1", "bucket=__HIVE_DEFAULT_PARTITION__"] or folders == ["bucket=0", "bucket=1"]
    for folder in ("bucket=0", "bucket=1"):
        part = spark.read.parquet(f"{path}/{folder}")
        expected = int(folder[-1])
        assert part.where(F.pmod("lines", F.lit(2)) != expected).count() == 0
    assert out.count() == src.count()


def test_merge_by_key_is_idempotent(spark):
    root = f"{scratch()}/clean"
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id bigint, v string")
    merge_by_key(spark, root, first, ["id"])
    update = spark.createDataFrame([(2, "B"), (3, "c")], "id bigint, v string")
    merge_by_key(spark, root, update, ["id"])
    merge_by_key(spark, root, update, ["id"])
    assert sorted(tuple(r) for r in read_merged(spark, root).collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_a_small_delivery_leaves_other_buckets_alone(spark):
    root = f"{scratch()}/clean"
    table = spark.range(2000).selectExpr("id", "'old' AS v", "id % 7 AS _bucket_like")
    assert read_merged(spark, root) is None
    assert merge_by_key(spark, root, table, ["id"], buckets=16) == list(range(16))
    before = set(read_merged(spark, root).inputFiles())
    touched = merge_by_key(spark, root, table.where("id IN (5, 1999)").withColumn("v", F.lit("new")), ["id"])
    after = set(read_merged(spark, root).inputFiles())
    assert 1 <= len(touched) <= 2 and len(after - before) <= 2 and len(before & after) >= 14
    # What a merge that was killed before its record leaves behind.
    table.write.parquet(f"{root}/parts/left-over/_bucket=3")
    assert merge_by_key(spark, root, table.limit(0), ["id"]) == []
    rows = read_merged(spark, root)
    assert rows.count() == 2000 and sorted(r.id for r in rows.where("v = 'new'").collect()) == [5, 1999]


def test_cached_table_releases(spark, sf001):
    df = spark.read.parquet(f"{sf001}/state_names.parquet").where("year = 2014")
    with cached_table(df, "cached_test") as cached:
        assert cached.is_cached
        assert spark.sql("SELECT count(*) FROM cached_test").first()[0] == df.count()
    assert not df.is_cached
    assert "cached_test" not in [t.name for t in spark.catalog.listTables()]


def test_skew_profile_and_partition_sizes(spark, sf001):
    df = spark.read.parquet(f"{sf001}/state_names.parquet")
    prof = key_skew_profile(df, "state").collect()
    assert sum(r["n_rows"] for r in prof) == df.count()
    assert prof[0]["n_rows"] == max(r["n_rows"] for r in prof)
    assert sum(r["n_rows"] for r in partition_sizes(df.repartition(4)).collect()) == df.count()


def test_preview_returns_unchanged_rows(spark, sf001):
    out = names.preview_state_names(spark, sf001).collect()
    src = set(tuple(r) for r in spark.read.parquet(f"{sf001}/state_names.parquet").collect())
    assert len(out) == 20 and all(tuple(r) in src for r in out)


def test_commit_ids_round_trip(spark, sf001):
    out = commits.commit_ids_text_round_trip(spark, sf001, f"{scratch()}/ids")
    assert out.schema["commit_id"].dataType.simpleString() == "bigint"


def test_text_buckets_keep_their_type(spark):
    df = spark.createDataFrame([(1, "007"), (2, "1e3")], "id int, code string")
    routed = route_by_key(df, F.col("code"), fresh_path(spark, "codes"))
    assert sorted(r["bucket"] for r in routed.collect()) == ["007", "1e3"]


def test_versions_need_no_success_files_and_uncommitted_ones_are_skipped(spark):
    root = fresh_path(spark, "merge")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        publish(spark.createDataFrame([(1,), (2,)], "id int"), root)
        publish(spark.createDataFrame([(1,), (2,), (3,)], "id int"), root)
        spark.range(9).write.parquet(f"{root}/v000003")
        assert sorted(r["id"] for r in read_current(spark, root).collect()) == [1, 2, 3]
        spark.range(9).write.parquet(f"{root}/other/v000001")
        with pytest.raises(ValueError, match="commit record"):
            read_current(spark, f"{root}/other")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_a_merge_shuffles_its_rows_once(spark):
    rows = spark.createDataFrame([(1, "old", False), (1, "new", True), (2, "kept", False)], "id bigint, v string, _delivered boolean")
    latest = _latest(rows, ["id"], 8)
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.id, r.v) for r in latest.collect()) == [(1, "new"), (2, "kept")]
