"""Jobs over space-separated salary lines (``name amount month``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.relational import lookup_join
from tablekit.plans.report import report
from tablekit.runtime import prepare_session, stored
from tablekit.sources.lines import parse_salary_lines
from tablekit.tables import read_table

# Calendar month names and their numbers.
MONTHS = (
    ("January", 1), ("February", 2), ("March", 3), ("April", 4), ("May", 5), ("June", 6),
    ("July", 7), ("August", 8), ("September", 9), ("October", 10), ("November", 11), ("December", 12),
)


def parsed_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return parse_salary_lines(read_table(spark, data_dir, "salary_lines"), "line")


def rejected_salary_lines(spark: SparkSession, data_dir: str) -> int:
    """Number of lines that are not ``name integer month``."""
    return parsed_salaries(spark, data_dir).where(~F.col("valid")).count()


def salary_average_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average salary per person over the valid lines; the number of rejected
    lines is printed.  Both come from one pass: rejected lines are the group
    without a name."""
    name = F.when(F.col("valid"), F.col("name"))
    groups = stored(parsed_salaries(spark, data_dir).groupBy(name.alias("name")).agg(
        F.avg(F.col("amount").cast("double")).alias("avg_salary"), F.count(F.lit(1)).alias("lines")), "salaries")
    rejected = groups.where("name IS NULL").select(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    report("salary_average_by_name", {"rejected_lines": rejected})
    return groups.where("name IS NOT NULL").select("name", "avg_salary")


def salary_by_month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salary and line count per calendar month, decoding month names
    through a twelve-row literal table (exact spelling)."""
    months = spark.createDataFrame(list(MONTHS), "month string, month_number int")
    valid = parsed_salaries(spark, data_dir).where("valid").select("month", "amount")
    joined = lookup_join(valid, months, "month")
    return (
        joined.groupBy("month_number", F.col("month").alias("month_name"))
        .agg(F.sum("amount").cast("bigint").alias("total"), F.count(F.lit(1)).alias("lines"))
        .orderBy("month_number")
    )


# ---- reference SQL (DuckDB dialect) ----

VALID_SALARY_LINES_SQL = r"""
SELECT f[1] AS name, CAST(f[2] AS BIGINT) AS amount, f[3] AS month
FROM (SELECT regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS f FROM salary_lines)
WHERE len(f) = 3 AND f[1] <> '' AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

SALARY_AVERAGE_BY_NAME_SQL = f"""
SELECT name, avg(amount) AS avg_salary FROM ({VALID_SALARY_LINES_SQL}) GROUP BY name
"""

SALARY_BY_MONTH_NUMBER_SQL = f"""
SELECT m.month_number, v.month AS month_name, CAST(sum(v.amount) AS BIGINT) AS total, count(*) AS lines
FROM ({VALID_SALARY_LINES_SQL}) v
JOIN (VALUES {", ".join(f"('{name}', {number})" for name, number in MONTHS)}) m(month, month_number)
  ON v.month = m.month
GROUP BY m.month_number, v.month ORDER BY m.month_number
"""
