"""Tables derived from the name counts and kept for others to read: clean counts,
small summaries, and the comparison of the two sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.java_aggregates import register_longest_string
from tablekit.operators.cleaning import drop_copies
from tablekit.operators.versions import publish, read_current
from tablekit.plans.report import JobResult
from tablekit.runtime import fresh_path, prepare_session
from tablekit.tables import read_table

_OUTER_SPACE = " \t\r\n"


def checked_counts(rows: DataFrame, *needed: str) -> DataFrame:
    """``rows`` with ``clean_name``, ``clean_gender`` and ``reason``, which says why a
    row cannot be counted and is null if it can.  ``needed`` columns must not be null."""
    trimmed = lambda c: F.trim(F.col(c), F.lit(_OUTER_SPACE))
    cleaned = rows.withColumns({"clean_name": F.lower(trimmed("name")), "clean_gender": F.upper(trimmed("gender"))})
    reason = F.when(F.coalesce("clean_name", F.lit("")) == "", "no name").when(
        F.coalesce(F.col("clean_gender").isin("F", "M"), F.lit(False)), F.lit(None)).otherwise("unknown gender")
    for column in (*needed, "count"):
        reason = F.coalesce(reason, F.when(F.col(column).isNull(), f"no {column}"))
    return cleaned.withColumn("reason", reason)


def _valid(rows: DataFrame, *kept: str) -> DataFrame:
    """The rows that can be counted, with cleaned name and gender.  Copies of a row pass
    or fail together, so they can be removed after this, from few columns."""
    return rows.where("reason IS NULL").select(
        "id", *kept, F.col("clean_gender").alias("gender"), F.col("clean_name").alias("name"), "count")


def _births() -> Column:
    return F.sum(F.col("count").cast("bigint"))


def run_clean_state_name_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> JobResult:
    """Publish the clean counts at ``<root>/clean`` and the rows set aside, each with a
    reason, at ``<root>/quarantine``.  A rerun replaces both; readers find whole tables."""
    root = root or fresh_path(spark, "state_name_counts")
    rows = checked_counts(read_table(prepare_session(spark), data_dir, "state_names"))
    publish(drop_copies(rows.where("reason IS NOT NULL").drop("clean_name", "clean_gender")), f"{root}/quarantine")
    publish(drop_copies(_valid(rows, "state", "year")).groupBy("state", "year", "gender", "name").agg(
        _births().alias("births"), F.count("*").alias("n_rows")), f"{root}/clean")
    clean, quarantine = read_current(spark, f"{root}/clean"), read_current(spark, f"{root}/quarantine")
    return JobResult(clean.drop("n_rows"), {
        "valid_rows": clean.agg(F.sum("n_rows")).first()[0] or 0, "quarantined_rows": quarantine.count(), "written_to": root})


def clean_state_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One figure per state, year, gender and name, whatever the case and outer
    white space they were delivered with."""
    return run_clean_state_name_counts(spark, data_dir).logged("clean_state_name_counts")


def national_state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """National and summed state births per name, year and gender, and the gap
    between them; a side without the name counts as 0 there.

    Both sides are summed before they meet, so no name's rows gather in one task."""
    prepare_session(spark)
    key = ["name", "year", "gender"]
    states = drop_copies(_valid(checked_counts(read_table(spark, data_dir, "state_names")), "year"))
    country = _valid(checked_counts(read_table(spark, data_dir, "national_names"), "year"), "year")
    both = states.groupBy(*key).agg(_births().alias("state_births")).join(
        country.groupBy(*key).agg(_births().alias("national_births")), key, "full")
    gap = F.coalesce("national_births", F.lit(0)) - F.coalesce("state_births", F.lit(0))
    return both.select(*key, "state_births", "national_births", gap.alias("gap"))


ROLLED_UP_SUMMARIES = """
SELECT state, year, sum(n_rows) AS n_rows, sum(births) AS births, longest_name(longest_name) AS longest_name
FROM {summaries}
GROUP BY GROUPING SETS ((state, year), (state), (year), ())
"""


def name_summary_rollup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows, births and the longest name per state and year, per state, per year and
    overall; null stands for "all".

    The summaries per state and year are stored at ``root``, and the levels above
    are worked out from these few rows alone."""
    root = root or fresh_path(spark, "name_summaries")
    register_longest_string(prepare_session(spark), "longest_name")
    rows = drop_copies(read_table(spark, data_dir, "state_names").select("id", "state", "year", "name", "count"))
    publish(rows.groupBy("state", "year").agg(
        F.count("*").alias("n_rows"), _births().alias("births"), F.call_function("longest_name", "name").alias("longest_name")), root)
    return spark.sql(ROLLED_UP_SUMMARIES, summaries=read_current(spark, root))


CLEAN_STATE_NAME_COUNTS_SQL = r"""
WITH rows AS (
  SELECT DISTINCT id, state, year, upper(trim(gender, E' \t\r\n')) AS gender, lower(trim(name, E' \t\r\n')) AS name, count
  FROM state_names)
SELECT state, year, gender, name, CAST(sum(count) AS BIGINT) AS births
FROM rows WHERE name <> '' AND gender IN ('F', 'M') AND count IS NOT NULL
GROUP BY ALL
"""

NATIONAL_STATE_RECONCILIATION_SQL = r"""
WITH rows AS (
  SELECT DISTINCT 's' AS side, id, year, upper(trim(gender, E' \t\r\n')) AS gender, lower(trim(name, E' \t\r\n')) AS name, count
  FROM state_names
  UNION ALL
  SELECT 'n', id, year, upper(trim(gender, E' \t\r\n')), lower(trim(name, E' \t\r\n')), count FROM national_names)
SELECT name, year, gender, CAST(sum(count) FILTER (side = 's') AS BIGINT) AS state_births,
       CAST(sum(count) FILTER (side = 'n') AS BIGINT) AS national_births,
       CAST(sum(CASE side WHEN 'n' THEN count ELSE -count END) AS BIGINT) AS gap
FROM rows WHERE name <> '' AND gender IN ('F', 'M') AND count IS NOT NULL AND year IS NOT NULL
GROUP BY name, year, gender
"""

NAME_SUMMARY_ROLLUP_SQL = """
SELECT state, year, count(*) AS n_rows, CAST(sum(count) AS BIGINT) AS births,
       coalesce(arg_min(name, (-length(name), name)) FILTER (name IS NOT NULL), '') AS longest_name
FROM (SELECT DISTINCT id, state, year, name, count FROM state_names)
GROUP BY GROUPING SETS ((state, year), (state), (year), ())
"""
