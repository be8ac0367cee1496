"""Jobs over the yearly name count tables.

``state_names``: (id, name, year, gender, state, count), one row per name,
year, gender and state as delivered; rows sharing an id are copies of one
delivery.  ``national_names``: the same without state.  Names and genders are
compared exactly as given: case, spaces and script make different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.aggregates import longest_string
from tablekit.functions.java_aggregates import register_longest_string
from tablekit.functions.sql_functions import in_range, register_between
from tablekit.operators import aggregates as agg
from tablekit.operators.cleaning import conform_schema, drop_copies
from tablekit.operators.layout import cached_table, compact_table, key_skew_profile, rebalance_table
from tablekit.operators.merge import merge_by_key, read_merged
from tablekit.operators.relational import share_of_total, top_per_group
from tablekit.runtime import fresh_path, prepare_session, shared_root
from tablekit.tables import read_table

NAME_COLUMNS = ("name", "year", "gender", "count")


def _state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "state_names")


def _national_names(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "national_names")


def top_female_name_per_state(
    spark: SparkSession, data_dir: str, year: int = 1945, gender: str = "F"
) -> DataFrame:
    """For each state, the most popular name of one gender in one year,
    every tied name kept; states ordered descending.

    Copies of a delivery cannot change a maximum or the set of tied names, so
    no de-duplication pass is needed: the final ``distinct`` collapses them.
    """
    rows = _state_names(spark, data_dir).where(
        (F.col("year") == year) & (F.col("gender") == gender)
        & F.col("name").isNotNull() & F.col("state").isNotNull() & F.col("count").isNotNull()
    ).select("state", "name", "count")
    return top_per_group(rows, ["state"], "count").distinct().orderBy(F.col("state").desc(), "name")


def names_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and national name counts stacked into one table, every row kept,
    tagged with their ``source``."""
    state = _state_names(spark, data_dir).select(F.lit("state").alias("source"), *NAME_COLUMNS)
    national = _national_names(spark, data_dir).select(F.lit("national").alias("source"), *NAME_COLUMNS)
    return state.unionByName(national)


def male_names_by_name_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male national name counts, globally sorted by name then year (nulls
    first).  Spark samples the sort keys and range-partitions the rows, so
    the sort is spread over all tasks; trailing tie-breakers (count, then a
    per-row id) let rows sharing a (name, year) pair split across ranges
    instead of piling into one task."""
    return (
        _national_names(spark, data_dir)
        .where(F.col("gender") == "M")
        .select("name", "year", "count", F.monotonically_increasing_id().alias("_row"))
        .orderBy(F.col("name").asc_nulls_first(), F.col("year").asc_nulls_first(), "count", "_row")
        .drop("_row")
    )


def national_births_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered births per year across the country (null year is a group)."""
    totals = agg.sum_by_key(_national_names(spark, data_dir), ["year"], "count", "births")
    return totals.orderBy(F.col("year").asc_nulls_first())


def distinct_male_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct boy name in the state counts (null is one value)."""
    return (
        _state_names(spark, data_dir)
        .where(F.col("gender") == "M")
        .select("name")
        .distinct()
        .orderBy(F.col("name").asc_nulls_first())
    )


def state_share_of_national_births(
    spark: SparkSession, data_dir: str, state: str = "NY"
) -> DataFrame:
    """Per year: one state's births, the national births, and their ratio.

    The state side is filtered before its delivery copies are removed, so
    only that state's rows are shuffled.  Years on one side only are dropped.
    """
    part = drop_copies(
        _state_names(spark, data_dir).where((F.col("state") == state) & F.col("year").isNotNull())
        .select("id", "year", "count")
    )
    whole = _national_names(spark, data_dir).where(F.col("year").isNotNull()).select("year", "count")
    shares = share_of_total(part, whole, ["year"], "count", "state_births", "national_births", "proportion")
    return shares.select("year", "proportion", "state_births", "national_births").orderBy("year")


# The record type that state name counts are bound to before totalling.
NAME_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("count", T.IntegerType()),
])


def female_name_totals(spark: SparkSession, data_dir: str, gender: str = "F") -> DataFrame:
    """Births per name of one gender, after binding the table to
    ``NAME_RECORD``; the binding fails before any row is read if a column is
    missing or cannot be widened."""
    typed = conform_schema(_state_names(spark, data_dir), NAME_RECORD)
    rows = drop_copies(typed.where(F.col("gender") == gender).select("id", "name", "count"))
    return agg.sum_by_key(rows, ["name"], "count", "total")


WW2_FUNCTION = "is_ww2_year"


def war_year_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year of the state counts flagged as a Second (1939-1945) or First
    (1914-1918) World War year, newest first.  The Second World War test is
    registered as the SQL function ``is_ww2_year``."""
    register_between(spark, WW2_FUNCTION, 1939, 1945)
    years = _state_names(spark, data_dir).select("year").distinct()
    return years.select(
        "year",
        F.coalesce(F.call_function(WW2_FUNCTION, F.col("year")), F.lit(False)).alias("is_ww2"),
        F.coalesce(in_range("year", 1914, 1918), F.lit(False)).alias("is_ww1"),
    ).orderBy(F.col("year").desc_nulls_last())


def male_names_in_war_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct boy names of 1939-1945, in reverse binary order; the year test
    is the registered SQL function, evaluated inside the scan's filter."""
    register_between(spark, WW2_FUNCTION, 1939, 1945)
    return (
        _state_names(spark, data_dir)
        .where((F.col("gender") == "M") & F.col("name").isNotNull())
        .where(F.call_function(WW2_FUNCTION, F.col("year")))
        .select("name")
        .distinct()
        .orderBy(F.col("name").desc())
    )


def max_name_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest name per year by binary comparison (null year is a group)."""
    return (
        _state_names(spark, data_dir)
        .groupBy("year")
        .agg(F.max("name").alias("max_name"))
        .orderBy(F.col("year").asc_nulls_first())
    )


LONGEST_NAME_FUNCTION = "longest_name"


def longest_name_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest name per year (most code points, ties to the smallest),
    ``''`` for a year without names.  Also registers the aggregate as
    ``longest_name`` for SQL ``GROUP BY`` queries."""
    register_longest_string(spark, LONGEST_NAME_FUNCTION)
    return (
        _state_names(spark, data_dir)
        .groupBy("year")
        .agg(longest_string("name").alias("longest_name"))
        .orderBy(F.col("year").asc_nulls_first())
    )


def approx_distinct_names_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct names per state and year; exact for groups of up to
    4,096 names, and off by about 1.6% beyond."""
    rows = _state_names(spark, data_dir).where(F.col("year").isNotNull())
    return agg.approx_distinct_by_key(rows, ["state", "year"], "name", "distinct_names")


def approx_median_count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of the name counts of each year."""
    rows = _state_names(spark, data_dir).where(F.col("year").isNotNull())
    return agg.approx_percentiles_by_key(rows, ["year"], "count", [0.5, 0.9], ["median", "p90"])


def female_counts_sorted_1945(spark: SparkSession, data_dir: str, year: int = 1945) -> DataFrame:
    """One year's female name rows sorted by state, then count, both
    descending (null counts last).  Name and a per-row id break ties, so a
    state whose rows share one count still spreads over several ranges."""
    return (
        _state_names(spark, data_dir)
        .where((F.col("year") == year) & (F.col("gender") == "F"))
        .select("name", "state", "count", F.monotonically_increasing_id().alias("_row"))
        .orderBy(F.col("state").desc(), F.col("count").desc_nulls_last(), "name", "_row")
        .drop("_row")
    )


def preview_state_names(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the state counts, unchanged."""
    return _state_names(spark, data_dir).limit(n)


def state_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per state and share of the table, largest first, to spot the
    keys that would overload one task in a shuffle on state."""
    return key_skew_profile(_state_names(spark, data_dir), "state")


def cached_state_names_reuse(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """Hold one year's state counts in memory while two queries read them
    (births per state, distinct names per state), then release them.

    The combined answer is checkpointed to the shared folder before the cache
    is released, so it is not recomputed from the source afterwards.
    Columns: state, births, distinct_names.
    """
    shared_root(spark)
    rows = _state_names(spark, data_dir).where(F.col("year") == year).select("id", "name", "state", "count")
    with cached_table(drop_copies(rows), "state_names_of_year") as cached:
        births = agg.sum_by_key(cached, ["state"], "count", "births")
        names = spark.sql(
            "SELECT state, count(DISTINCT name) AS distinct_names "
            "FROM state_names_of_year GROUP BY state"
        )
        return births.join(names, "state", "full_outer").checkpoint()


def compact_state_names(spark: SparkSession, data_dir: str, max_files: int = 8) -> DataFrame:
    """Rewrite the state counts into at most ``max_files`` Parquet files,
    merging partitions without a shuffle; returns the rewritten table."""
    return compact_table(_state_names(spark, data_dir), fresh_path(spark, "compact_state_names"), max_files)


def rebalance_state_names(spark: SparkSession, data_dir: str, files: int = 16) -> DataFrame:
    """Rewrite the state counts into ``files`` Parquet files of near-equal
    row counts whatever the state skew; returns the rewritten table."""
    return rebalance_table(_state_names(spark, data_dir), fresh_path(spark, "rebalance_state_names"), files)


def state_names_dedup_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the state counts into a clean table keyed by id: a delivered id
    replaces the stored row, a new id is inserted.  The delivery is loaded
    twice to show that a repeated delivery changes nothing; returns the
    final table."""
    root = target or fresh_path(spark, "state_names_clean")
    delivery = _state_names(spark, data_dir)
    merge_by_key(spark, root, delivery, ["id"])
    merge_by_key(spark, root, delivery, ["id"])
    return read_merged(spark, root)


def top_names_by_decade(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most registered names of each decade across the country,
    with their births and rank (ties share a rank, so a decade may list more
    than ``k`` names).  Births are summed per (decade, name) first, so the
    ranking window only sees one row per name and decade, and the group
    limit trims each task's candidates before the shuffle."""
    rows = _national_names(spark, data_dir).where(F.col("year").isNotNull() & F.col("name").isNotNull())
    per_name = rows.groupBy(
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"), "name"
    ).agg(F.sum(F.col("count").cast("bigint")).alias("births")).where(F.col("births").isNotNull())
    ranked = per_name.withColumn(
        "rank", F.rank().over(Window.partitionBy("decade").orderBy(F.col("births").desc()))
    ).where(F.col("rank") <= k)
    return ranked.select("decade", "name", "births", F.col("rank").cast("int")).orderBy("decade", "rank", "name")


def national_gender_balance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female and male births per year across the country and the female
    share of them.  Gender is read after trimming spaces and upper-casing,
    so delivered variants such as ``f`` and ``F `` count as ``F``; other
    values are left out.  One grouped pass with conditional sums."""
    rows = _national_names(spark, data_dir).where(F.col("year").isNotNull())
    g = F.upper(F.trim(F.col("gender")))
    c = F.col("count").cast("bigint")
    out = rows.groupBy("year").agg(
        F.sum(F.when(g == "F", c)).alias("female_births"),
        F.sum(F.when(g == "M", c)).alias("male_births"),
    )
    both = F.coalesce(F.col("female_births"), F.lit(0)) + F.coalesce(F.col("male_births"), F.lit(0))
    return out.withColumn(
        "female_share", F.try_divide(F.coalesce(F.col("female_births"), F.lit(0)).cast("double"), both)
    ).orderBy("year")


def state_names_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """State count rows delivered in a later batch than the first one of their
    state and year.  A row's batch is the earliest that brought its id; rows
    without a known batch are never late."""
    arrived = read_table(spark, data_dir, "state_name_deliveries").groupBy("id").agg(F.min("batch").alias("batch"))
    rows = drop_copies(read_table(prepare_session(spark), data_dir, "state_names").select("id", "state", "year", "count"))
    known = rows.join(arrived.where("batch IS NOT NULL"), "id")
    first = known.groupBy("state", "year").agg(F.min("batch").alias("first_batch"))
    return known.join(first, ["state", "year"]).where("batch > first_batch").select(
        "id", "state", "year", "count", "batch", "first_batch")


# ---- reference SQL (DuckDB dialect) stating the rows of the jobs above ----

TOP_FEMALE_NAME_PER_STATE_SQL = """
WITH q AS (
  SELECT state, name, count FROM state_names
  WHERE year = 1945 AND gender = 'F' AND name IS NOT NULL AND state IS NOT NULL AND count IS NOT NULL),
m AS (SELECT state, max(count) AS top FROM q GROUP BY state)
SELECT DISTINCT q.state, q.name, q.count FROM q JOIN m ON q.state = m.state AND q.count = m.top
ORDER BY q.state DESC, q.name
"""

NAMES_UNION_ALL_SQL = """
SELECT 'state' AS source, name, year, gender, count FROM state_names
UNION ALL
SELECT 'national' AS source, name, year, gender, count FROM national_names
"""

MALE_NAMES_BY_NAME_YEAR_SQL = """
SELECT name, year, count FROM national_names WHERE gender = 'M'
ORDER BY name NULLS FIRST, year NULLS FIRST
"""

NATIONAL_BIRTHS_BY_YEAR_SQL = """
SELECT year, CAST(sum(count) AS BIGINT) AS births FROM national_names GROUP BY year ORDER BY year NULLS FIRST
"""

DISTINCT_MALE_NAMES_SQL = """
SELECT DISTINCT name FROM state_names WHERE gender = 'M' ORDER BY name NULLS FIRST
"""

STATE_SHARE_OF_NATIONAL_BIRTHS_SQL = """
WITH s AS (
  SELECT year, CAST(sum(count) AS BIGINT) AS state_births
  FROM (SELECT DISTINCT id, year, count FROM state_names WHERE state = 'NY' AND year IS NOT NULL)
  GROUP BY year),
n AS (
  SELECT year, CAST(sum(count) AS BIGINT) AS national_births
  FROM national_names WHERE year IS NOT NULL GROUP BY year)
SELECT s.year,
       CASE WHEN n.national_births = 0 THEN NULL
            ELSE CAST(s.state_births AS DOUBLE) / n.national_births END AS proportion,
       s.state_births, n.national_births
FROM s JOIN n ON s.year = n.year ORDER BY s.year
"""

FEMALE_NAME_TOTALS_SQL = """
SELECT name, CAST(sum(count) AS BIGINT) AS total
FROM (SELECT DISTINCT id, name, count FROM state_names WHERE gender = 'F')
GROUP BY name
"""

WAR_YEAR_FLAGS_SQL = """
SELECT DISTINCT year,
       coalesce(year BETWEEN 1939 AND 1945, false) AS is_ww2,
       coalesce(year BETWEEN 1914 AND 1918, false) AS is_ww1
FROM state_names ORDER BY year DESC
"""

MALE_NAMES_IN_WAR_YEARS_SQL = """
SELECT DISTINCT name FROM state_names
WHERE gender = 'M' AND year BETWEEN 1939 AND 1945 AND name IS NOT NULL
ORDER BY name DESC
"""

MAX_NAME_BY_YEAR_SQL = """
SELECT year, max(name) AS max_name FROM state_names GROUP BY year ORDER BY year NULLS FIRST
"""

LONGEST_NAME_BY_YEAR_SQL = """
WITH r AS (
  SELECT year, name, row_number() OVER (PARTITION BY year ORDER BY length(name) DESC, name) AS rn
  FROM state_names WHERE name IS NOT NULL),
y AS (SELECT DISTINCT year FROM state_names)
SELECT y.year, coalesce(r.name, '') AS longest_name
FROM y LEFT JOIN r ON y.year IS NOT DISTINCT FROM r.year AND r.rn = 1
ORDER BY y.year NULLS FIRST
"""

FEMALE_COUNTS_SORTED_1945_SQL = """
SELECT name, state, count FROM state_names WHERE year = 1945 AND gender = 'F'
ORDER BY state DESC, count DESC NULLS LAST
"""

STATE_SKEW_PROFILE_SQL = """
SELECT state, count(*) AS n_rows, count(*) / (SELECT count(*) FROM state_names) AS share
FROM state_names GROUP BY state ORDER BY n_rows DESC, state
"""

CACHED_STATE_NAMES_REUSE_SQL = """
SELECT state, CAST(sum(count) AS BIGINT) AS births, count(DISTINCT name) AS distinct_names
FROM (SELECT DISTINCT id, name, state, count FROM state_names WHERE year = 2014)
GROUP BY state
"""

STATE_NAMES_ROWS_SQL = "SELECT id, name, year, gender, state, count FROM state_names"

STATE_NAMES_ONE_PER_ID_SQL = "SELECT DISTINCT id, name, year, gender, state, count FROM state_names"

TOP_NAMES_BY_DECADE_SQL = """
WITH d AS (
  SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, name, CAST(sum(count) AS BIGINT) AS births
  FROM national_names WHERE year IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT decade, name, births, CAST(rank() OVER (PARTITION BY decade ORDER BY births DESC) AS INTEGER) AS rank
      FROM d WHERE births IS NOT NULL)
SELECT decade, name, births, rank FROM r WHERE rank <= 10 ORDER BY decade, rank, name
"""

NATIONAL_GENDER_BALANCE_BY_YEAR_SQL = """
WITH t AS (
  SELECT year,
         CAST(sum(CASE WHEN upper(trim(gender)) = 'F' THEN count END) AS BIGINT) AS female_births,
         CAST(sum(CASE WHEN upper(trim(gender)) = 'M' THEN count END) AS BIGINT) AS male_births
  FROM national_names WHERE year IS NOT NULL GROUP BY year)
SELECT year, female_births, male_births,
       CASE WHEN coalesce(female_births, 0) + coalesce(male_births, 0) = 0 THEN NULL
            ELSE CAST(coalesce(female_births, 0) AS DOUBLE) / (coalesce(female_births, 0) + coalesce(male_births, 0))
       END AS female_share
FROM t ORDER BY year
"""

STATE_NAMES_LATE_ROWS_SQL = """
WITH b AS (SELECT id, min(batch) AS batch FROM state_name_deliveries GROUP BY id),
r AS (SELECT DISTINCT s.id, state, year, count, batch FROM state_names s JOIN b ON s.id = b.id WHERE batch IS NOT NULL),
f AS (SELECT *, min(batch) OVER (PARTITION BY state, year) AS first_batch FROM r)
SELECT * FROM f WHERE batch > first_batch
"""
