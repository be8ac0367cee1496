"""Approximate aggregates against exact answers computed here."""

import math

import pytest
from pyspark.sql import functions as F

from tablekit.plans import names


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_names_within_bounds(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    got = {(r["state"], r["year"]): r["distinct_names"] for r in names.approx_distinct_names_per_state(spark, data_dir).collect()}
    exact = {
        (r["state"], r["year"]): r["n"]
        for r in spark.read.parquet(f"{data_dir}/state_names.parquet").where("year IS NOT NULL")
        .groupBy("state", "year").agg(F.count_distinct("name").alias("n")).collect()
    }
    assert set(got) == set(exact)
    within10 = 0
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n, key
        assert abs(got[key] - n) <= 0.25 * max(n, 1)
        within10 += abs(got[key] - n) <= 0.10 * max(n, 1)
    assert within10 >= 0.95 * len(exact)


def test_approx_percentiles_within_rank_tolerance(spark, sf001):
    got = {r["year"]: (r["median"], r["p90"]) for r in names.approx_median_count_by_year(spark, sf001).collect()}
    groups = {}
    for r in spark.read.parquet(f"{sf001}/state_names.parquet").where("year IS NOT NULL").select("year", "count").collect():
        groups.setdefault(r["year"], []).append(r["count"])
    assert set(got) == set(groups)
    for year, values in groups.items():
        vals = sorted(v for v in values if v is not None)
        if not vals:
            assert got[year] == (None, None)
            continue
        n = len(vals)
        for q, value in zip((0.5, 0.9), got[year]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks, (year, q)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9
