"""Quality rules whose thresholds come from the corpus itself.

A fixed cut-off on, say, symbols per word fits one language or site and fails
another.  Here every (language, source) group gets its own limits from quantile
sketches of each measure.  Sketches merge, so a source with few documents uses
the merged sketch of its language.  A document fails where a measure lies far
outside the middle of its group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.native import once, positions, words_of
from tablekit.runtime import stored

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Limit:
    """How far from its group's median a measure may lie: ``spreads`` times the
    distance from the median to the nearer quartile, and ``least`` at least."""

    measure: str
    least: float
    spreads: float = 10.0
    both_sides: bool = False


LIMITS = (
    Limit("chars_per_word", least=1.5, both_sides=True),
    Limit("symbols_per_word", least=0.2),
    Limit("dup_line_share", least=0.5),
    Limit("repeat_share", least=0.4),
)


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows found twice or more in the text."""
    def windows(hashes: Column) -> Column:
        return F.transform(positions(F.size(hashes) - 2), lambda i: F.xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]))

    def covered(found: Column) -> Column:
        # Start positions of repeated windows, ascending: each covers three
        # words, less those that the next one covers too.
        return once(found, lambda at: F.aggregate(positions(F.size(at)), F.lit(0).cast("bigint"), lambda n, i: n + F.least(
            F.lit(3), F.coalesce(F.get(at, i + 1) - at[i], F.lit(3)))))

    def repeats(window: Column) -> Column:
        ordered = F.array_sort(F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return once(ordered, lambda s: covered(F.array_sort(F.transform(F.filter(
            F.transform(s, lambda x, i: F.struct(x.i.alias("i"), (
                F.coalesce(F.get(s, i - 1).h == x.h, F.lit(False)) | F.coalesce(F.get(s, i + 1).h == x.h, F.lit(False))).alias("twice"))),
            lambda x: x.twice), lambda x: x.i))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return once(once(hashes, windows), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), repeats(w)).otherwise(F.lit(0).cast("bigint")))


def measures(text: Column) -> Column:
    """The measures of one text, as a struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return once(words_of(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        once(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("all"),
                                       (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup"))).alias("lines"),
        repeated_words(words).alias("n_repeat_words")))


def judged(docs: DataFrame, *carried: str) -> DataFrame:
    """``row`` (a struct of the carried columns), the measures ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` and ``kept`` for every row of ``docs``.

    A text fails the base rules with under 50 words or with more than half its
    words in repeated windows; null and empty texts fail so.  ``kept`` also
    needs every measure within the group's limits.  Null languages and sources
    are groups like any other.  Repeated rows are judged alike.
    """
    m = docs.select(F.struct(*carried).alias("row"), "lang", "source", measures(F.col("text")).alias("m")).select(
        "row", "lang", "source", "m.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.dup").alias("n_dup_lines"),
        F.col("m.lines.all").alias("n_lines"), "m.n_repeat_words")
    n = F.col("n_words")
    measured = stored(m.withColumns({
        "base_failed": (n < 50) | (100 * F.col("n_repeat_words") > 50 * n),
        "chars_per_word": F.col("word_chars") / F.greatest(n, F.lit(1)),
        "symbols_per_word": F.col("n_symbols") / F.greatest(n, F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / F.greatest(n, F.lit(1))}), "measures")
    bounds = thresholds(measured.where("NOT base_failed"))
    joined = measured.alias("d").join(
        bounds.alias("t"), F.expr("d.lang <=> t.lang AND d.source <=> t.source"), "left")
    within = [F.coalesce(F.col(x.measure).between(F.col(f"t.{x.measure}_low"), F.col(f"t.{x.measure}_high")), F.lit(True))
              for x in LIMITS]
    kept = ~F.col("base_failed")
    for fits in within:
        kept = kept & fits
    return joined.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         kept.alias("kept"))


def thresholds(measured: DataFrame, enough: int = 100) -> DataFrame:
    """Lowest and highest allowed value of each measure per (lang, source).

    One sketch per group and measure; groups with fewer than ``enough``
    documents use their language's merged sketches.
    """
    names = [x.measure for x in LIMITS]
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in names])
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(c).alias(c) for c in names])
    both = groups.alias("g").join(languages.alias("l"), F.expr("g.lang <=> l.lang"))
    sketches = both.select("g.lang", "g.source", *[
        F.when(F.col("n") >= enough, F.col(f"g.{c}")).otherwise(F.col(f"l.{c}")).alias(c) for c in names])
    quartiles = sketches.select("lang", "source", *[
        F.kll_sketch_get_quantile_double(c, F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(c) for c in names])

    def room(x: Limit) -> Column:
        q = F.col(x.measure)
        return F.greatest(F.lit(x.least), x.spreads * F.least(q[1] - q[0], q[2] - q[1]))

    return quartiles.select("lang", "source", *[b for x in LIMITS for b in (
        (F.col(x.measure)[1] - room(x) if x.both_sides else F.lit(float("-inf"))).alias(f"{x.measure}_low"),
        (F.col(x.measure)[1] + room(x)).alias(f"{x.measure}_high"))])


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with their own columns."""
    return judged(docs, *docs.columns).where("kept").select("row.*")
