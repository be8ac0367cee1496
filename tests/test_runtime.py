"""Where jobs put their outputs."""

from tablekit.runtime import fresh_path, list_data_files, list_subdirs, shared_root


def test_shared_root_follows_the_session(spark):
    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir()
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(root)


def test_listing_helpers(spark):
    path = fresh_path(spark, "listing")
    spark.range(10).repartition(2).write.parquet(f"{path}/part")
    assert list_subdirs(spark, path) == ["part"]
    assert len(list_data_files(spark, path, ".parquet")) == 2
    assert list_subdirs(spark, f"{path}/absent") == []
