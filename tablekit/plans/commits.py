"""Jobs over commits (commit_id, author, skill, lines) and developer
profiles (handle, language).

Rows of ``commits`` sharing a commit_id are copies of one delivery and
count once.  Authors and handles match exactly: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import aggregates as agg
from tablekit.operators import sets
from tablekit.operators.cleaning import drop_copies
from tablekit.operators.layout import route_by_key
from tablekit.operators.relational import cogroup, parity, sorted_values
from tablekit.runtime import fresh_path, prepare_session
from tablekit.sources.files import read_integer_lines, read_text_pairs, write_text_lines, write_text_pairs
from tablekit.tables import read_table


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "commits")


def _unique_commits(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """One row per commit, with ``commit_id`` and the requested columns.

    Copies of a commit are identical, so projecting before removing them is
    exact, and only the needed columns are hashed and shuffled."""
    return drop_copies(_commits(spark, data_dir).select("commit_id", *cols))


def _developers(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "developers")


def commit_lines_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total changed lines per author (64-bit, negatives included)."""
    return agg.sum_by_key(_unique_commits(spark, data_dir, "author", "lines"), ["author"], "lines", "total_lines")


def commit_lines_list_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line count of each author in one ascending list, nulls first.

    The list of an author is built in one task by nature; its size is the
    author's commit count.
    """
    rows = _unique_commits(spark, data_dir, "author", "lines")
    return rows.groupBy("author").agg(sorted_values("lines").alias("lines_list"))


def commits_with_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits of authors with a profile, with the profile's language.

    Spark's adaptive planner broadcasts the profiles when their measured size
    is small and otherwise shuffles both sides on the handle.
    """
    commits = _unique_commits(spark, data_dir, "author", "lines")
    devs = _developers(spark, data_dir).select(F.col("handle").alias("author"), "language")
    return commits.join(devs, "author", "inner").select("commit_id", "author", "language", "lines")


def commit_count_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per author among authors with a profile."""
    counts = agg.count_by_key(_unique_commits(spark, data_dir, "author"), ["author"], "commits")
    return counts.join(_developers(spark, data_dir).select(F.col("handle").alias("author")), "author", "left_semi")


def most_active_author(commits: DataFrame) -> str | None:
    """The author with the most commits; ties go to the smallest name."""
    top = (
        commits.groupBy("author").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("author").asc()).limit(1)
    )
    return top.select("author").scalar()


def commits_of_author(spark: SparkSession, data_dir: str, author: str | None = None) -> DataFrame:
    """Every (language, lines) pair stored under one author, by default the
    author with the most commits."""
    if author is None:
        author = most_active_author(_unique_commits(spark, data_dir, "author"))
    rows = commits_with_language(spark, data_dir)
    return rows.where(F.col("author") == F.lit(author)).select("commit_id", "language", "lines")


def commits_developers_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every handle in profiles or commits: its profile languages and its
    line counts, side by side; a missing side is an empty list."""
    out = cogroup(
        _developers(spark, data_dir), _unique_commits(spark, data_dir, "author", "lines"),
        "handle", "author", "language", "lines",
        key_name="name", left_name="languages", right_name="lines_list",
    )
    return out.orderBy(F.col("name").desc())


def largest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commit with the largest change in magnitude, sign kept."""
    return agg.largest_magnitude(_commits(spark, data_dir), "author", "lines")


def largest_change_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, author and lines of the largest change in magnitude."""
    return agg.largest_magnitude_by_key(_commits(spark, data_dir), ["skill"], "author", "lines")


def commit_parity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each commit keyed by the parity of its line count (negative odd
    counts get 1), with the 64-bit square of the count."""
    lines = F.col("lines")
    return _commits(spark, data_dir).select(
        "commit_id", "lines", parity(lines).alias("parity"),
        (lines.cast("bigint") * lines.cast("bigint")).alias("square"),
    )


def language_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages used in commits or named in profiles (null is a value)."""
    return sets.union_distinct(_commits(spark, data_dir), "skill", _developers(spark, data_dir), "language", "language")


def language_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages found both in commits and in profiles."""
    return sets.intersect_distinct(_commits(spark, data_dir), "skill", _developers(spark, data_dir), "language", "language")


def language_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages named in profiles that no commit uses."""
    return sets.except_distinct(_developers(spark, data_dir), "language", _commits(spark, data_dir), "skill", "language")


def language_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pairing of a profile language with a commit language."""
    return sets.distinct_pairs(
        _developers(spark, data_dir), "language", "profile_language",
        _commits(spark, data_dir), "skill", "commit_language",
    )


def commit_ids_text_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write commit ids as text, one per line, into a new folder (an existing
    folder is refused), and read them back as integers."""
    path = path or fresh_path(spark, "commit_ids")
    write_text_lines(_commits(spark, data_dir), "commit_id", path, mode="errorifexists")
    return read_integer_lines(spark, path, "commit_id")


def profiles_sequencefile_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store profiles as (handle, language) Text pairs in a SequenceFile and
    read them back; a null language is stored as ''."""
    path = path or fresh_path(spark, "profiles_seq")
    write_text_pairs(_developers(spark, data_dir), "handle", "language", path)
    return read_text_pairs(spark, path, "key", "value")


def route_commits_by_parity(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write commits into one folder per parity bucket of their line count
    (null lines get their own folder); returns the written rows with bucket."""
    path = path or fresh_path(spark, "commits_by_parity")
    out = route_by_key(_commits(spark, data_dir), parity("lines"), path, "bucket")
    return out.select("commit_id", "author", "skill", "lines", F.col("bucket").cast("int"))


def commit_author_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits whose author matches no profile handle exactly but matches one
    after trimming white space and folding case: per (author, handle), the number
    of such commits.  Sizes what exact matching leaves unjoined.

    Commits are counted per author first, so both joins see one row for each.
    """
    unique = _unique_commits(spark, data_dir, "author").groupBy("author").agg(F.count("*").alias("commits"))
    folded = lambda c: F.lower(F.trim(F.col(c), F.lit(" \t\r\n")))
    devs = _developers(spark, data_dir).select("handle")
    missed = unique.join(devs.withColumnRenamed("handle", "author"), "author", "left_anti")
    keyed = missed.withColumn("_key", folded("author"))
    return keyed.join(devs.withColumn("_key", folded("handle")), "_key").select("author", "handle", "commits")


def even_square_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square every commit's line count, keep the even squares and multiply them.

    One row: ``even_squares``, ``zeros`` among them, ``product`` (0 if there are
    zeros, infinity beyond a double's range) and ``log10_product``, the base-10
    logarithm of the product of the others, which stays finite.
    """
    lines = F.col("lines").cast("bigint")
    squares = _unique_commits(spark, data_dir, "lines").select((lines * lines).alias("square")).where("square % 2 = 0")
    sums = squares.agg(
        F.count("square").alias("even_squares"), F.count_if(F.col("square") == 0).alias("zeros"),
        F.product(F.when(F.col("square") > 0, F.col("square"))).alias("product"),
        F.sum(F.when(F.col("square") > 0, F.log10("square"))).alias("log10_product"))
    return sums.withColumn("product", F.when(F.col("zeros") > 0, 0.0).otherwise(F.col("product")))


def developer_language_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each developer's main language by commits, and whether their profile
    names another one.  Languages compare in lower case; ties go to the smallest."""
    commits = _unique_commits(spark, data_dir, "author", "skill").where("skill IS NOT NULL")
    counts = commits.groupBy("author", F.lower("skill").alias("skill")).count()
    main = counts.groupBy("author").agg(
        F.min_by("skill", F.struct(-F.col("count"), "skill")).alias("main_language"),
        F.sum("count").alias("commits"), F.max("count").alias("most"))
    return _developers(spark, data_dir).join(main, F.col("handle") == F.col("author")).select(
        "handle", F.col("language").alias("profile_language"), "main_language", "commits",
        (F.col("most") / F.col("commits")).alias("share"),
        F.coalesce(F.lower("language") != F.col("main_language"), F.lit(True)).alias("outdated"))


# ---- reference SQL (DuckDB dialect) ----

COMMIT_LINES_BY_AUTHOR_SQL = """
SELECT author, CAST(sum(lines) AS BIGINT) AS total_lines FROM (SELECT DISTINCT * FROM commits) GROUP BY author
"""

COMMIT_LINES_LIST_BY_AUTHOR_SQL = """
SELECT author, list(lines ORDER BY lines NULLS FIRST) AS lines_list
FROM (SELECT DISTINCT * FROM commits) GROUP BY author
"""

COMMITS_WITH_LANGUAGE_SQL = """
SELECT c.commit_id, c.author, d.language, c.lines
FROM (SELECT DISTINCT * FROM commits) c JOIN developers d ON c.author = d.handle
"""

COMMIT_COUNT_BY_AUTHOR_SQL = """
SELECT c.author, count(*) AS commits
FROM (SELECT DISTINCT * FROM commits) c JOIN developers d ON c.author = d.handle
GROUP BY c.author
"""

COMMITS_OF_AUTHOR_SQL = """
WITH c AS (SELECT DISTINCT * FROM commits),
top AS (SELECT author FROM c GROUP BY author ORDER BY count(*) DESC, author LIMIT 1)
SELECT c.commit_id, d.language, c.lines
FROM c JOIN developers d ON c.author = d.handle JOIN top ON c.author = top.author
"""

COMMITS_DEVELOPERS_COGROUP_SQL = """
WITH c AS (SELECT DISTINCT * FROM commits),
l AS (SELECT handle AS name, list(language ORDER BY language NULLS FIRST) AS languages
      FROM developers GROUP BY handle),
r AS (SELECT author AS name, list(lines ORDER BY lines NULLS FIRST) AS lines_list FROM c GROUP BY author)
SELECT coalesce(l.name, r.name) AS name,
       coalesce(l.languages, CAST([] AS VARCHAR[])) AS languages,
       coalesce(r.lines_list, CAST([] AS INTEGER[])) AS lines_list
FROM l FULL OUTER JOIN r ON l.name = r.name
ORDER BY name DESC
"""

LARGEST_CHANGE_SQL = """
WITH b AS (
  SELECT author, lines FROM (SELECT DISTINCT * FROM commits WHERE lines IS NOT NULL)
  ORDER BY abs(lines) DESC, author, lines LIMIT 1)
SELECT b.author, b.lines FROM (SELECT 1 AS one) o LEFT JOIN b ON true
"""

LARGEST_CHANGE_BY_SKILL_SQL = """
SELECT skill, author, lines FROM (
  SELECT skill, author, lines,
         row_number() OVER (PARTITION BY skill ORDER BY abs(lines) DESC, author, lines) AS rn
  FROM (SELECT DISTINCT * FROM commits WHERE lines IS NOT NULL))
WHERE rn = 1
"""

COMMIT_PARITY_KEYS_SQL = """
SELECT commit_id, lines, CAST(((lines % 2) + 2) % 2 AS INTEGER) AS parity,
       CAST(lines AS BIGINT) * lines AS square
FROM commits
"""

LANGUAGE_UNION_SQL = "SELECT skill AS language FROM commits UNION SELECT language FROM developers"

LANGUAGE_INTERSECTION_SQL = "SELECT skill AS language FROM commits INTERSECT SELECT language FROM developers"

LANGUAGE_DIFFERENCE_SQL = "SELECT language FROM developers EXCEPT SELECT skill AS language FROM commits"

LANGUAGE_PAIRS_SQL = """
SELECT p.language AS profile_language, c.skill AS commit_language
FROM (SELECT DISTINCT language FROM developers) p CROSS JOIN (SELECT DISTINCT skill FROM commits) c
"""

COMMIT_IDS_SQL = "SELECT commit_id FROM commits"

PROFILE_PAIRS_SQL = "SELECT handle AS key, coalesce(language, '') AS value FROM developers"

COMMITS_WITH_PARITY_BUCKET_SQL = """
SELECT commit_id, author, skill, lines, CAST(((lines % 2) + 2) % 2 AS INTEGER) AS bucket FROM commits
"""

COMMIT_AUTHOR_NORMALISATION_SQL = r"""
WITH c AS (SELECT DISTINCT commit_id, author FROM commits),
missed AS (SELECT * FROM c WHERE author NOT IN (SELECT handle FROM developers))
SELECT m.author, d.handle, count(*) AS commits
FROM missed m JOIN developers d ON lower(trim(m.author, E' \t\r\n')) = lower(trim(d.handle, E' \t\r\n'))
GROUP BY m.author, d.handle
"""

DEVELOPER_LANGUAGE_REFRESH_SQL = """
WITH c AS (SELECT DISTINCT commit_id, author, lower(skill) AS skill FROM commits WHERE skill IS NOT NULL),
n AS (SELECT author, skill, count(*) AS n FROM c GROUP BY ALL),
m AS (SELECT author, first(skill ORDER BY n DESC, skill) AS main, sum(n) AS total, max(n) AS most FROM n GROUP BY author)
SELECT handle, language, main, CAST(total AS BIGINT), most / total, coalesce(lower(language) <> main, true)
FROM developers JOIN m ON handle = author
"""

EVEN_SQUARE_PRODUCT_SQL = """
WITH s AS (SELECT lines::BIGINT * lines AS q FROM (SELECT DISTINCT commit_id, lines FROM commits) WHERE lines % 2 = 0)
SELECT count(*), count(*) FILTER (q = 0),
       CASE WHEN count(*) FILTER (q = 0) > 0 THEN 0.0 ELSE product(q::DOUBLE) END, sum(log10(q)) FILTER (q > 0)
FROM s
"""
