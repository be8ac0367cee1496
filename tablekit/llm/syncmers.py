"""Document fingerprints from closed syncmers.

Words are the letters of a text.  A run of ``K`` words is a closed syncmer if
the smallest hash among its runs of ``S`` words is that of the first or the
last one.  Whether a run is chosen depends on nothing around it, so a passage
has the same anchors in every document, wherever it stands; and of every
``K - S`` consecutive runs at least one is chosen.  A text is led in by empty
words, which gives even a single word an anchor.

The fingerprint keeps every anchor with its position.  Two texts are compared by
their links: two anchors that follow each other, and how far apart they stand.
A passage that both hold gives both the same links, wherever it stands and
however long the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.native import bigint, once, positions
from tablekit.runtime import stored

K, S = 4, 2

#: Words end at white space, and after each character of scripts that put none
#: between words (Thai, Lao, kana, Han, Hangul).
WORD_ENDS = r"[\x20\x09-\x0D]+|(?<=[฀-໿぀-ヿ㐀-鿿가-힯])"


def anchors(text: Column) -> Column:
    """The closed syncmers of a text in order: an array of (``position`` of the
    first word, ``hash``), where positions under 0 count the empty words before it."""
    def chosen(pairs: Column) -> Column:
        inner = K - S
        closed = F.filter(positions(F.size(pairs) - inner), lambda i: (
            F.least(pairs[i], pairs[i + inner]) <= F.least(*[pairs[i + j] for j in range(inner + 1)])))
        return F.transform(closed, lambda i: F.struct(
            (i - (K - 1)).alias("position"), F.hash(pairs[i], pairs[i + inner]).alias("hash")))

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_ENDS), "")
    led_in = F.concat(F.array_repeat(F.lit(0).cast("bigint"), K - 1), F.transform(words, lambda w: F.xxhash64(w)))
    pairs = once(led_in, lambda h: F.transform(
        positions(F.size(h) - S + 1), lambda i: F.xxhash64(*[h[i + j] for j in range(S)])))
    return once(pairs, chosen)


def as_text(found: Column) -> Column:
    """Anchors as a string of nine hexadecimal digits each: how many words after
    the one before it an anchor starts (the first: after position ``-K``), which
    is one digit, and its hash."""
    def digits(anchor: Column, i: Column) -> Column:
        step = anchor.position - F.coalesce(F.get(found, i - 1).position, F.lit(-K))
        return F.hex(F.shiftleft(step.cast("bigint"), 32).bitwiseOR(anchor.hash.cast("bigint").bitwiseAND(0xFFFFFFFF)))

    return F.lower(F.array_join(F.transform(found, digits), ""))


def links(found: Column) -> Column:
    """The distinct links between the anchors of a text, without those that the
    empty words before it take part in."""
    def link(i: Column) -> Column:
        return F.xxhash64(found[i].hash, found[i + 1].hash, found[i + 1].position - found[i].position)

    inside = F.filter(positions(F.size(found) - 1), lambda i: found[i].position >= 0)
    return F.array_distinct(F.transform(inside, link))


def likeness(a: Column, b: Column) -> Column:
    """Share of the links of the text with fewer of them that the other text has
    too, from 0 to 1.  ``a`` and ``b`` are structs of a text's ``anchors`` and
    ``links``.  If a text is too short for a link, single anchors are compared;
    texts without words are alike."""
    def share(x: Column, y: Column) -> Column:
        return F.size(F.array_intersect(x, y)) / F.least(F.size(x), F.size(y))

    def hashes(x: Column) -> Column:
        return F.array_distinct(x.anchors.hash)

    return (F.when((F.size(a.links) > 0) & (F.size(b.links) > 0), share(a.links, b.links))
            .when((F.size(a.anchors) > 0) & (F.size(b.anchors) > 0), share(hashes(a), hashes(b)))
            .otherwise((F.size(a.anchors) == F.size(b.anchors)).cast("double")))


def fingerprint(text: Column) -> Column:
    """A struct of the ``anchors`` and ``links`` of a text."""
    return once(anchors(text), lambda x: F.struct(x.alias("anchors"), links(x).alias("links")))


def neighbours(ids: DataFrame) -> DataFrame:
    """``(doc_id, next_id)``: the next smaller id of the distinct ``doc_id``
    values; the largest follows the smallest.

    Ids are sorted over all partitions; only each partition's smallest and
    largest id meet in one place.
    """
    ranged = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ids")
    ends = ranged.groupBy("part").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    before = Window.orderBy("part")
    entry = ends.select("part", F.coalesce(F.lag("high").over(before), F.max("high").over(
        before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("entry"))
    inside = ranged.withColumn("below", F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id")))
    return inside.join(entry, "part").select(*ids.columns, F.coalesce("below", "entry").alias("next_id"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one, in which the start of the next
    document (by falling ``doc_id``) takes the place of the second half.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts count
    as empty.  Where rows share a ``doc_id``, the smallest text among them is the
    next document.  A row without ``doc_id`` has no next document: nothing follows its
    first half, and ``near_next`` is null.
    """
    texts = docs.select(bigint(docs, "doc_id"), "text")
    text = F.coalesce("text", F.lit(""))
    half = F.floor(F.length("text") / 2).cast("int")
    named = texts.where("doc_id IS NOT NULL")
    # The next text travels whole: its anchors take more room than its words.
    follows = neighbours(named.select("doc_id").distinct())
    nexts = (follows.withColumnRenamed("doc_id", "for_id").join(named, F.col("next_id") == F.col("doc_id"))
             .groupBy("for_id").agg(F.min(text).alias("next")))
    alone = texts.where("doc_id IS NULL").select("doc_id", text.alias("text"), F.lit(None).cast("string").alias("next"))
    both = named.join(nexts, F.col("doc_id") == F.col("for_id")).select("doc_id", text.alias("text"), "next").unionByName(alone)
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.coalesce(F.substring("next", F.lit(1), half), F.lit("")))

    def compared(x: Column) -> Column:
        return F.struct(as_text(x.own.anchors).alias("fingerprint"), as_text(x.changed.anchors).alias("edited_fingerprint"),
                        likeness(x.own, x.changed).alias("near_edited"),
                        F.when(x.following.isNotNull(), likeness(x.own, x.following)).alias("near_next"))

    prints = F.struct(fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("changed"),
                      F.when(F.col("next").isNotNull(), fingerprint(F.col("next"))).alias("following"))
    return both.withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        once(prints, compared).alias("found")).select("doc_id", "n_chars", "edited_sha256", "found.*")
