"""Operators on small inputs built here, including edge rows."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablekit.functions.aggregates import longest_string
from tablekit.functions.java_aggregates import register_longest_string
from tablekit.functions.sql_functions import in_range, mismatch_flag, register_between
from tablekit.operators import aggregates as agg
from tablekit.operators import sets
from tablekit.operators.cleaning import SchemaMismatch, conform_schema, drop_copies, strict_double
from tablekit.operators.relational import cogroup, lookup_join, parity, share_of_total, top_per_group
from tablekit.plans.names import NAME_RECORD


def rows(df, *cols):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_top_per_group_keeps_ties_and_skips_null_groups(spark):
    df = spark.createDataFrame(
        [("CA", "Ann", 5), ("CA", "Bea", 5), ("CA", "Cat", 3), ("NY", "Dee", None), ("TX", "Eve", 1)],
        "state string, name string, count int",
    )
    assert rows(top_per_group(df, ["state"], "count")) == [("CA", "Ann", 5), ("CA", "Bea", 5), ("TX", "Eve", 1)]


def test_share_of_total_null_on_zero_and_drops_one_sided_keys(spark):
    part = spark.createDataFrame([(1, 5), (2, 3), (3, 1)], "year int, c int")
    whole = spark.createDataFrame([(1, 10), (2, 0), (4, 7)], "year int, c int")
    out = {r["year"]: r["share"] for r in share_of_total(part, whole, ["year"], "c").collect()}
    assert out == {1: 0.5, 2: None}


def test_cogroup_gives_empty_list_for_missing_side(spark):
    profiles = spark.createDataFrame([("mira", "Go"), ("tom", "Rust"), ("kai", None)],
                                     "name string, language string")
    commits = spark.createDataFrame([("mira", 7), ("tom", 5), ("uwe", None)], "name string, lines int")
    out = {r["key"]: (r["left_values"], r["right_values"])
           for r in cogroup(profiles, commits, "name", "name", "language", "lines").collect()}
    assert out["kai"] == ([None], [])
    assert out["uwe"] == ([], [None])
    assert out["mira"] == (["Go"], [7])


def test_join_pair_fixture(spark):
    commits = spark.createDataFrame([("mira", 7), ("tom", 5), ("uwe", 3)], "name string, lines int")
    profiles = spark.createDataFrame([("tom", "Rust"), ("mira", "Go"), ("kai", "Go")], "name string, language string")
    joined = commits.join(profiles, "name")
    assert rows(joined, "name", "language", "lines") == [("mira", "Go", 7), ("tom", "Rust", 5)]


@pytest.mark.parametrize("values", [[-52, 11], [11, -52], [52, -52], [-52, 52]])
def test_largest_magnitude_keeps_sign_and_breaks_ties(spark, values):
    df = spark.createDataFrame([("a", v) for v in values], "author string, lines int")
    assert rows(agg.largest_magnitude(df, "author", "lines")) == [("a", -52)]


def test_largest_magnitude_of_nothing_is_one_null_row(spark):
    df = spark.createDataFrame([("a", None)], "author string, lines int")
    assert rows(agg.largest_magnitude(df, "author", "lines")) == [(None, None)]


def test_largest_magnitude_by_key_fixture(spark):
    df = spark.createDataFrame([("Go", "mira", 12), ("Go", "tom", -31), ("Rust", "kai", 4), (None, "uwe", 9)],
                               "skill string, author string, lines int")
    got = {r["skill"]: (r["author"], r["lines"]) for r in agg.largest_magnitude_by_key(df, ["skill"], "author", "lines").collect()}
    assert got == {"Go": ("tom", -31), "Rust": ("kai", 4), None: ("uwe", 9)}


READINGS = [10, 12] * 10 + [500]


def test_summary_stats_population_deviation(spark):
    df = spark.createDataFrame([(float(v),) for v in READINGS] + [(None,)], "value double")
    r = agg.summary_stats(df, "value").first()
    assert r["n"] == 21 and r["total"] == 720
    assert r["mean"] == pytest.approx(720 / 21)
    assert r["stdev"] == pytest.approx((252440 / 21 - (720 / 21) ** 2) ** 0.5)


def test_drop_outliers_removes_only_the_far_value(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(READINGS)] + [(99, None)], "id int, value double")
    kept = [r["value"] for r in agg.drop_outliers(df, "value").collect()]
    assert len(kept) == 20 and 500.0 not in kept


def test_drop_outliers_constant_column_keeps_nothing(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0)], "id int, value double")
    assert agg.drop_outliers(df, "value").count() == 0


def test_product_of_even_squares(spark):
    df = spark.createDataFrame([(v,) for v in [3, 6, 7, 10]], "value int")
    sq = df.select((F.col("value") * F.col("value")).alias("sq")).where(parity("sq") == 0)
    assert agg.product_of(sq, "sq").first()[0] == 3600


def test_parity_of_negative_odd_is_one(spark):
    df = spark.createDataFrame([(-3,), (-4,), (5,), (None,)], "v int")
    assert [r[0] for r in df.select(parity("v")).collect()] == [1, 0, 1, None]


LANG = {
    "server": ["Go", "Rust", "Java", "Go"],
    "data": ["Python", "R", "Java", "SQL"],
    "page": ["Elm", "Dart", "SQL", "Elm", "Java"],
}


def lang(spark, name):
    return spark.createDataFrame([(v,) for v in LANG[name]], "value string")


def test_set_algebra_fixture(spark):
    assert sets.union_distinct(lang(spark, "page"), "value", lang(spark, "server"), "value", "v").count() == 6
    inter = rows(sets.intersect_distinct(lang(spark, "server"), "value", lang(spark, "data"), "value", "v"))
    assert inter == [("Java",)]
    diff = rows(sets.except_distinct(lang(spark, "page"), "value", lang(spark, "data"), "value", "v"))
    assert diff == [("Dart",), ("Elm",)]
    assert sets.distinct_pairs(lang(spark, "page"), "value", "a", lang(spark, "server"), "value", "b").count() == 12


def test_except_distinct_treats_null_as_a_value(spark):
    a = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,)], "v string")
    b = spark.createDataFrame([("b",), (None,)], "v string")
    assert rows(sets.except_distinct(a, "v", b, "v", "v")) == [("a",)]


def test_strict_double_refuses_comma_and_empty(spark):
    df = spark.createDataFrame([("0,9167",), ("",), ("0.4167",), ("22",), ("1e3",), (None,), ("NaN",)], "age string")
    assert [r[0] for r in df.select(strict_double("age")).collect()] == [None, None, 0.4167, 22.0, None, None, None]


def test_conform_schema_widens_and_refuses(spark):
    df = spark.createDataFrame([(1, "Ann", 1945, "F", "CA", 5)], "Id int, Name string, Year int, Gender string, State string, Count int")
    bound = conform_schema(df, NAME_RECORD)
    assert [f.dataType.simpleString() for f in bound.schema.fields] == ["bigint", "string", "bigint", "string", "string", "int"]
    with pytest.raises(SchemaMismatch):
        conform_schema(df.drop("State"), NAME_RECORD)
    with pytest.raises(SchemaMismatch):
        conform_schema(df.withColumn("Count", F.col("Count").cast("bigint")), NAME_RECORD)


def test_drop_copies(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None)], "id int, v string")
    assert rows(drop_copies(df)) == [(1, "a"), (2, None)]


def test_longest_string_and_sql_aggregate_agree(spark):
    df = spark.createDataFrame([(1, "bb"), (1, "aa"), (1, "z"), (1, None), (2, None), (3, "Пётр"), (3, "Anna")],
                               "k int, w string")
    native = {r["k"]: r["w"] for r in df.groupBy("k").agg(longest_string("w").alias("w")).collect()}
    assert native == {1: "aa", 2: "", 3: "Anna"}
    register_longest_string(spark, "longest_word_test")
    df.createOrReplaceTempView("words_test")
    via_sql = {r["k"]: r["w"] for r in spark.sql("SELECT k, longest_word_test(w) AS w FROM words_test GROUP BY k").collect()}
    assert via_sql == native


def test_registered_year_range_in_sql_filter_and_expression(spark):
    register_between(spark, "is_ww2_test", 1939, 1945)
    df = spark.createDataFrame([(1938,), (1939,), (1945,), (1946,)], "year int")
    df.createOrReplaceTempView("years_test")
    assert [r[0] for r in spark.sql("SELECT year FROM years_test WHERE is_ww2_test(year) ORDER BY year").collect()] == [1939, 1945]
    assert [r[0] for r in df.selectExpr("is_ww2_test(year)").collect()] == [False, True, True, False]
    assert [r[0] for r in df.select(in_range("year", 1914, 1918)).collect()] == [False] * 4
    with pytest.raises(ValueError):
        register_between(spark, "bad name; DROP", 1, 2)


def test_mismatch_flag(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (1.9, 1.0)], "a double, p double")
    assert [r[0] for r in df.select(mismatch_flag("a", "p", as_integer=True)).collect()] == ["", "ERROR", ""]


def test_lookup_join_drops_unmatched(spark):
    facts = spark.createDataFrame([(1, "x"), (8, "y")], "type int, name string")
    dim = spark.createDataFrame([(1, "one")], "type int, label string")
    assert rows(lookup_join(facts, dim, "type")) == [(1, "x", "one")]


def test_unknown_column_is_an_analysis_error(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(AnalysisException):
        df.select("b").collect()


def test_map_records_equals_expressions(spark):
    import pandas as pd

    from tablekit.functions.records import map_records
    from tablekit.operators.relational import sql_over_views

    df = spark.createDataFrame([("Ann", "F", 5), ("Bo", "M", 7), ("Cy", "F", None), ("Ann", "F", 2)],
                               "name string, gender string, count int")

    def females(batch: pd.DataFrame) -> pd.DataFrame:
        kept = batch[batch["gender"] == "F"]
        return pd.DataFrame({"name": kept["name"], "count": kept["count"].astype("Int64")})

    mapped = map_records(df, females, "name string, count bigint").groupBy("name").agg(F.sum("count").alias("t"))
    via_sql = sql_over_views(spark, "SELECT name, sum(count) AS t FROM names_v WHERE gender = 'F' GROUP BY name",
                             names_v=df)
    assert rows(mapped) == rows(via_sql) == [("Ann", 7), ("Cy", None)]


def test_cached_table_by_sql_statements(spark, sf001):
    from tablekit.operators.layout import cached_table
    df = spark.read.parquet(f"{sf001}/state_names.parquet").where("year = 1945")
    with cached_table(df, "names_1945_sql", use_sql=True) as t:
        assert spark.catalog.isCached("names_1945_sql")
        assert t.count() == df.count()
    assert "names_1945_sql" not in [x.name for x in spark.catalog.listTables()]


def test_register_aggregate_any_series_function(spark):
    import pandas as pd

    from tablekit.functions.aggregates import register_aggregate
    from pyspark.sql import types as T

    def spread(values: pd.Series) -> float:
        v = values.dropna()
        return float(v.max() - v.min()) if len(v) else None

    register_aggregate(spark, "spread_test", spread, T.DoubleType())
    spark.createDataFrame([(1, 3.0), (1, 7.5), (2, None), (2, 1.0)], "k int, v double").createOrReplaceTempView("spread_v")
    got = {r[0]: r[1] for r in spark.sql("SELECT k, spread_test(v) FROM spread_v GROUP BY k").collect()}
    assert got == {1: 4.5, 2: 0.0}


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_set_operations_join_distinct_values(spark):
    a, b = (spark.range(n).selectExpr("CAST(id % 3 + %d AS string) AS v".replace("%d", str(k))) for n, k in ((50, 0), (70, 1)))
    for op, want in ((sets.intersect_distinct, ["1", "2"]), (sets.except_distinct, ["0"])):
        out = op(a, "v", b, "v", "v")
        second_input = _plan(out).split("Join ")[1].split("\n")[-4:]
        assert any("+- Aggregate" in x for x in second_input), second_input
        assert sorted(r.v for r in out.collect()) == want
