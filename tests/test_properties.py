"""Relational results do not depend on row order or partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablekit.operators import aggregates as agg
from tablekit.operators.relational import cogroup, sorted_values, top_per_group

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(-500, 500))),
    min_size=0, max_size=40,
)


def as_set(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_results_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int")
    shuffled = df.repartition(parts)
    assert as_set(agg.largest_magnitude_by_key(df, ["k"], "k", "v")) == \
        as_set(agg.largest_magnitude_by_key(shuffled, ["k"], "k", "v"))
    assert as_set(df.groupBy("k").agg(sorted_values("v"))) == as_set(shuffled.groupBy("k").agg(sorted_values("v")))
    assert as_set(top_per_group(df, ["k"], "v")) == as_set(top_per_group(shuffled, ["k"], "v"))
    assert as_set(cogroup(df, shuffled, "k", "k", "v", "v")) == as_set(cogroup(shuffled, df, "k", "k", "v", "v"))
    if rows:
        expected = max((abs(v), ) for _, v in rows if v is not None) if any(v is not None for _, v in rows) else None
        got = agg.largest_magnitude(shuffled.withColumn("a", F.lit("x")), "a", "v").first()["v"]
        assert (got is None and expected is None) or abs(got) == expected[0]
