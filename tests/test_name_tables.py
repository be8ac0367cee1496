"""Laws of the tables derived from the name counts, on rows made up for the test."""

import tempfile

import pytest

from tablekit.functions.java_aggregates import register_longest_string
from tablekit.operators.versions import Publisher, publish, read_current
from tablekit.plans import name_tables
from tablekit.runtime import list_subdirs

COLUMNS = "id bigint, name string, year int, gender string, state string, count int"


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="tablekit-names-")
    states = [(1, " Anna\t", 1950, "f ", "CA", 7), (1, " Anna\t", 1950, "f ", "CA", 7), (2, "ANNA", 1950, "F", "CA", 8),
              (3, "Анна", 1950, "F", "CA", 1), (4, "anna lee", 1950, "F", "NY", 2), (5, " \n", 1950, "F", "NY", 3),
              (6, None, 1950, "F", "NY", 4), (7, "Bo", 1950, "x", "NY", 5), (8, "Bo", 1950, None, "NY", 5), (9, "Bo", 1951, "M", "NY", None)]
    country = [(1, "anna", 1950, "F", 20), (2, "Bo", None, "M", 9), (3, "cy", 1950, "m", 6)]
    spark.createDataFrame(states, COLUMNS).write.parquet(f"{folder}/state_names.parquet")
    spark.createDataFrame(country, COLUMNS.replace("state string, ", "")).write.parquet(f"{folder}/national_names.parquet")
    return folder


def test_every_id_is_counted_or_set_aside_with_a_reason(spark, tables):
    root = f"{tables}/out"
    for _ in range(2):  # a rerun replaces both tables
        result = name_tables.run_clean_state_name_counts(spark, tables, root)
    assert sorted(map(tuple, result.frame.collect())) == [
        ("CA", 1950, "F", "anna", 15), ("CA", 1950, "F", "анна", 1), ("NY", 1950, "F", "anna lee", 2)]
    assert (result.report["valid_rows"], result.report["quarantined_rows"]) == (4, 5)
    aside = read_current(spark, f"{root}/quarantine")
    assert {r.id: r.reason for r in aside.collect()} == {
        5: "no name", 6: "no name", 7: "unknown gender", 8: "unknown gender", 9: "no count"}
    assert aside.where("id = 5").first().name == " \n"


def test_no_name_of_either_side_is_lost(spark, tables):
    assert sorted(map(tuple, name_tables.national_state_reconciliation(spark, tables).collect())) == [
        ("anna", 1950, "F", 15, 20, 5), ("anna lee", 1950, "F", 2, None, -2), ("cy", 1950, "M", None, 6, 6), ("анна", 1950, "F", 1, None, -1)]


def test_upper_levels_follow_from_the_stored_summaries(spark, tables):
    got = {(r.state, r.year): (r.n_rows, r.births, r.longest_name) for r in name_tables.name_summary_rollup(spark, tables).collect()}
    assert got == {("CA", 1950): (3, 16, " Anna\t"), ("NY", 1950): (5, 19, "anna lee"), ("NY", 1951): (1, None, "Bo"),
                   ("CA", None): (3, 16, " Anna\t"), ("NY", None): (6, 19, "anna lee"),
                   (None, 1950): (8, 35, "anna lee"), (None, 1951): (1, None, "Bo"), (None, None): (9, 35, "anna lee")}


def test_the_sql_aggregate_merges_partial_results(spark):
    register_longest_string(spark, "longest_part_test")
    # Outside the first 65,536 characters, byte order and the order of Java's strings differ.
    words = spark.createDataFrame([(1, "🎉z"), (1, "￮z"), (1, "a"), (2, None)], "k int, w string").repartition(3)
    longest = spark.sql("SELECT k, longest_part_test(w) AS w FROM {words} GROUP BY k", words=words)
    assert "partial_longest_part_test" in longest._jdf.queryExecution().executedPlan().toString()
    assert dict(map(tuple, longest.collect())) == {1: "￮z", 2: ""}


def test_a_first_write_that_was_killed_does_not_block_the_table(spark):
    root = tempfile.mkdtemp(prefix="tablekit-versions-")
    publish(spark.range(3), root)
    # What a killed write leaves: a begun version without a commit record.
    spark.range(9).write.mode("overwrite").parquet(f"{root}/v000001")
    assert read_current(spark, root) is None
    publish(spark.range(4), root)
    assert read_current(spark, root).count() == 4


def test_a_publisher_removes_only_its_own_old_versions(spark):
    root = tempfile.mkdtemp(prefix="tablekit-versions-")
    publish(spark.range(1), root)
    publisher = Publisher(root, kept=2)
    for n in range(2, 6):
        publisher.publish(spark.range(n))
    assert [n for n in list_subdirs(spark, root) if n[0] == "v"] == ["v000001", "v000004", "v000005"]
    assert read_current(spark, root).count() == 5
