"""Operators on documents against plain Python versions, odd rows included."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablekit.llm import passages, quality, simhash, syncmers, toxicity
from tablekit.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, keys string, at int"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented documents: copies, near copies, shared passages and odd rows."""
    r = np.random.default_rng(3)
    text = lambda n: " ".join(f"w{x}" for x in r.integers(0, 900, n))
    base, shared = text(300), text(20)
    rows = [base, base, base.replace("w1 ", "w2 ", 1), base + " tail", f"{text(40)} {shared} {text(9)}",
            f"{shared}\n{text(60)}\t{shared}", text(12), text(13), "", None, "  \n ", "one", "É x É", "A b C a B c",
            "buy now\n" * 40, "a** b## " * 60, text(20_000), text(200), text(200),
            f"{text(30)} {'now buy ' * 30}{text(30)}"]
    return [(3 * i + 1, t) for i, t in enumerate(rows)] + [(None, base), (1, base)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None, 0, "x", 1) for i, t in made_up_texts()], SCHEMA).repartition(3)


def fingerprint(text):
    words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = made_up_texts()
    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    smallest = {g: min(i for (i, _), h in zip(rows, group) if h == g and i is not None) for g in group}
    expected = sorted((i or -1, p, smallest[g]) for (i, _), p, g in zip(rows, prints, group))
    got = simhash.near_duplicates(docs).collect()
    assert sorted((d or -1, f % 2**64, c) for d, f, c in got) == expected


@pytest.mark.parametrize("block", [16, 4096])
def test_trie_links_connect_what_all_pairs_connect(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    r = np.random.default_rng(1)
    near = [int(0x1234567890ABCDEF) ^ sum(1 << int(b) for b in r.integers(0, 64, 2)) for _ in range(200)]
    far = [int(x) for x in r.integers(0, 2**63, 300)]
    prints = sorted({x - 2**64 if x >= 2**63 else x for x in near + far})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), 3)
    got = {(r.node, r.component) for r in components(links).collect()}
    parent = {p: p for p in prints}
    for _ in range(5):
        for a in prints:
            for b in prints:
                if ((a ^ b) % 2**64).bit_count() <= 3:
                    parent[a] = parent[b] = min(parent[a], parent[b])
    sizes = Counter(parent.values())
    assert got == {(p, q) for p, q in parent.items() if sizes[q] > 1}


def test_components_of_a_long_path_and_of_nothing(spark):
    path = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components(path).collect()} == {(i, 0) for i in range(61)}
    assert components(path.limit(0)).count() == 0


def test_repeated_passages_match_all_windows(docs):
    rows = made_up_texts()
    windows = lambda w: [tuple(w[i:i + 13]) for i in range(len(w) - 12)]
    first: dict = {}
    for i, t in rows:
        for w in windows(WORD.findall(t or "")) if i is not None else ():
            first[w] = min(first.get(w, i), i)
    expected = []
    for i, t in rows:
        words = WORD.findall(t or "")
        gone = {p + k for p, w in enumerate(windows(words)) if i is not None and first[w] < i for k in range(13)}
        expected.append((i or -1, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = passages.remove_repeats(docs).collect()
    assert sorted((d or -1, *rest) for d, *rest in got) == sorted(expected)
    assert passages.without_repeats(docs).columns == docs.columns


def test_cut_texts_keep_their_lines(spark):
    # Made-up texts that share a passage of 13 words.
    passage = " ".join(f"p{n}" for n in range(13))
    texts = [passage, f"def f():\n    a\n\n    b {passage}\n\tc  d\n", f"{passage} a\n b", f"a\n\n{passage} z\n{passage}\n", "a\n b  c"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.text for r in passages.without_repeats(frame).orderBy("doc_id").collect()] == [
        passage, "def f():\n    a\n\n    b\n\tc  d\n", "a\n b", "a\n\nz\n", "a\n b  c"]


def test_quality_measures_match_plain_counts(docs):
    for r in quality.judged(docs, "text").collect():
        text = r.row.text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {p + k for p, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_limits_follow_the_group(spark):
    # Made-up prose in two sources, one of which has much longer words.
    rows = [(i, " ".join(f"{'x' * (4 if i % 2 else 12)}{i * 97 + k:06d}" for k in range(60)), "en", f"s{i % 2}") for i in range(400)]
    rows += [(1000, " ".join(f"{'x' * 12}{k}" for k in range(60)), "en", "s1"), (1001, " ".join(f"a{k}$$$" for k in range(60)), None, None)]
    out = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert 1000 not in out and set(range(400)) <= out


def test_edited_texts_and_fingerprints(docs):
    rows = sorted({i: t or "" for i, t in made_up_texts() if i is not None}.items(), reverse=True)
    following = dict(zip([i for i, _ in rows], [t for _, t in rows[1:] + rows[:1]]))
    for r in syncmers.compare_edited(docs.select("*", F.col("text").alias("start"))).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = r.text or ""
        edited = text[:len(text) - len(text) // 2] + following[r.doc_id][:len(text) // 2]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_next <= 1 and (r.near_edited == 1 if text == edited else 0 <= r.near_edited <= 1)
        if len(text) > 1000 and text.count("w") > 200:
            assert r.near_edited > 0.3


def test_fingerprints_find_short_shared_passages(spark):
    # Made-up words: a passage in two texts, a text inside a much longer one, and the same words in another order.
    words = lambda start, n: [f"w{x}" for x in range(start, start + n)]
    passage, inner = words(0, 50), words(1000, 200)
    pairs = [(words(2000, 500) + passage + words(3000, 450), words(4000, 200) + passage + words(5000, 750)),
             (words(10_000, 9000) + inner + words(30_000, 10_800), inner), (inner, words(6000, 200)),
             (words(0, 400), [w for at in range(395, -1, -5) for w in words(at, 5)])]
    frame = spark.createDataFrame([(" ".join(a), " ".join(b)) for a, b in pairs], "a string, b string")
    prints = frame.select(syncmers.fingerprint(F.col("a")).alias("a"), syncmers.fingerprint(F.col("b")).alias("b"))
    near = [r[0] for r in prints.select(syncmers.likeness(F.col("a"), F.col("b"))).collect()]
    assert 0.03 < near[0] < 0.07 and near[1] == 1 and near[2] == 0 and near[3] < 0.2
    for found, text in prints.select("a.anchors", syncmers.as_text(F.col("a.anchors"))).collect():
        at, read = -syncmers.K, []
        for i in range(0, len(text), 9):
            at += int(text[i], 16)
            read.append((at, int(text[i + 1:i + 9], 16)))
        assert read == [(x.position, x.hash % 2**32) for x in found]


def test_severity_on_held_out_texts(spark):
    # Made-up words; "bad..." ones stand for insults.
    r = np.random.default_rng(5)
    def text(bad):
        words = [f"w{x}" for x in r.integers(0, 300, 40)] + [f"badword{x}!" for x in r.integers(0, 9, bad)]
        return " ".join(r.permutation(words))
    rows = [(i, text(0 if i % 4 else 1 + i % 3 * 4)) for i in range(1200)] + [(2000, None), (2001, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.where("doc_id < 800").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    out = toxicity.grade(docs, toxicity.train(docs, labels), "doc_id").select("row.doc_id", "expected_severity", "grade", "toxic").collect()
    held = [x for x in out if 800 <= x.doc_id < 2000]
    assert np.mean([x.toxic == (x.doc_id % 4 == 0) for x in held]) > 0.97
    severity = lambda bad: np.mean([x.expected_severity for x in held if x.doc_id % 4 == 0 and x.doc_id % 3 == bad])
    assert severity(0) < severity(2) and all(x.grade == 0 for x in out if x.doc_id >= 2000)
    harmless = toxicity.train(docs, labels.where("toxic = 0"))
    assert not toxicity.grade(docs, harmless, "doc_id").where("toxic").count()


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (simhash.near_duplicates, passages.remove_repeats, quality.keep_good, syncmers.compare_edited):
        assert job(none).count() == 0


def test_pipeline_steps_keep_the_columns(docs):
    labels = docs.where("doc_id IS NOT NULL").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    for step in (lambda d: toxicity.drop_toxic(d, labels), quality.keep_good, simhash.drop_near_duplicates, passages.without_repeats):
        assert step(docs).dtypes == docs.dtypes
    cut = {r.doc_id: r for r in passages.without_repeats(docs).where("doc_id IS NOT NULL").collect()}
    assert cut[4].text == "" and cut[4].n_chars == 0 and cut[31].text == "  \n "
