"""Token ids, packing, token files, totals and page texts."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm import bpe, packing, pages, rollups, tokens, wavelet
from tablekit.runtime import fresh_path

FILE = tokens.default_tokenizer()
ODD = [None, "", " ", "a", " a  b ", "\n\n a\tb", "I'll  don't 12 ½² x.", "a <|endoftext|> b<|endoftext|>", "aaaaaaaaaaaaaaaaa",
       "日本語🎉 x,", "=" * 300, "a  b  c", "word " * 3000]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(7 * i, t, "s", None) for i, t in enumerate(ODD)] + [(None, "a b", None, "x")],
                                 "doc_id bigint, text string, source string, lang string").repartition(3)


def test_own_codec_and_remembered_chunks_match_the_library(library):
    codec, chance = bpe.BytePairCodec(FILE), random.Random(2)
    texts = ODD + ["".join(chance.choice("ab \n'sélt1²=-.,\x1c\x85 ​") for _ in range(30)) for _ in range(500)]
    expected = [library(t) for t in texts]
    assert [codec.ids(t or "") for t in texts] == expected
    assert [codec.text(ids) for ids in expected] == [t or "" for t in texts]
    for encoder in (tokens.library_encoder(FILE), tokens.ChunkEncoder(lambda new: [np.array(codec.ids(s), "<u4").tobytes() for s in new], 5)):
        assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)] == expected


def test_documents_survive_encoding_and_decoding(docs, library):
    text = {i: t for i, t, *_ in docs.collect()}
    for r in bpe.encode_and_decode(docs, FILE).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library(text[r.doc_id]) and r.decoded == (text[r.doc_id] or "")


def test_pieces_are_powers_of_two_and_hold_every_id_once(docs, library):
    pieces: dict = {}
    rows = packing.pack(docs, FILE, longest=64).collect()
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= 64 and r.offset == 0
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, t, *_ in docs.collect():
        assert np.frombuffer(b"".join(ids for _, ids in sorted(pieces[i])), "<u4").tolist() == [*library(t), packing.END_ID]


def test_a_bucket_holds_pieces_of_one_length(spark, docs):
    path = fresh_path(spark, "pieces")
    pieces = packing.pack(docs, FILE, longest=64)
    packing.write_by_length(pieces, path)
    bucket = spark.read.parquet(f"{path}/length=8")
    assert {len(r.ids) for r in bucket.collect()} == {4 * 8} and bucket.count() == pieces.where("length = 8").count()
    assert spark.read.parquet(path).count() == pieces.count()
    assert packing.pack(docs.limit(0), FILE).count() == 0


@pytest.mark.parametrize("ids", [[0], [5] * 1500, list(range(1100)), [70_000, 3, 70_000]])
def test_wavelet_matrix_answers_like_the_plain_sequence(ids):
    matrix = wavelet.WaveletMatrix.of(np.array(ids, np.uint32))
    assert matrix.ids().tolist() == ids
    assert [matrix.access(i) for i in range(0, len(ids), 97)] == ids[::97]
    for token in {ids[0], ids[-1], 4}:
        places = [i for i, x in enumerate(ids) if x == token]
        assert matrix.rank(token) == len(places)
        assert [matrix.select(token, n) for n in range(min(len(places), 5))] == places[:5]


def test_token_files_give_every_document_back(spark, docs, library):
    path = fresh_path(spark, "shards")
    wavelet.write_shards(docs, path, FILE, shard_ids=50)
    start, expected = 0, []
    for i, t, *_ in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = np.array([*library(t), packing.END_ID], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in wavelet.read_documents(spark, path).orderBy("start").collect()] == expected
    assert wavelet.count_id(spark, path, packing.END_ID).agg(F.sum("occurrences")).first()[0] >= len(expected)


def test_totals_count_a_batch_once_and_forget_withdrawn_documents(spark, docs, library):
    root = fresh_path(spark, "totals")
    signed = lambda frame, sign: frame.withColumn("sign", F.lit(sign))
    assert rollups.totals(spark, root).count() == 0
    assert rollups.apply_batch(spark, root, "day-1", signed(docs, 1), FILE, "v1")
    assert not rollups.apply_batch(spark, root, "day-1", signed(docs, 1), FILE, "v1")
    # What a failed run leaves behind is not committed and does not count.
    rollups.differences(signed(docs, 1), FILE, "v1").write.parquet(f"{root}/differences/left-over")
    assert rollups.apply_batch(spark, root, "day-2", signed(docs.where("source IS NULL"), -1), FILE, "v1")
    rows = [r for r in docs.collect() if r.source]
    assert [tuple(r) for r in rollups.totals(spark, root).collect()] == [
        ("s", None, "v1", len(rows), sum(len(library(r.text)) for r in rows))]


# A made-up page with the parts that are no main text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="x7"><p>Told on every page</p></div><div class="text"><h1>Caf&eacute; {n}</h1><p>First <b>line<br>goes
on<p>Second &amp; last {n}</div><script>var a = "<p>no</p>";</script><form><p>Mail</p></form>
<div id="comments"><p>Nice!</p></div><footer>&copy; Site</footer></body></html>"""


def test_page_text_leaves_out_what_a_site_repeats(spark):
    rows = [(n, f"https://Site.example/{n}", PAGE.format(n=n)) for n in range(6)]
    rows += [(10, "https://other.example/", PAGE.format(n=10)), (11, None, None), (12, "no url", ""),
             (13, None, "<p>Outside<article><p>Inside <i>it</i></article><p>Outside"), (13, None, "<div title='a>b'>x < y")]
    got = sorted((r.page_id, r.text) for r in pages.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect())
    main = "Café {0}\n\nFirst line goes on\n\nSecond & last {0}"
    assert got == [*((n, main.format(n)) for n in range(6)), (10, "Told on every page\n\n" + main.format(10)), (11, ""), (12, ""),
                   (13, "Inside it"), (13, "x < y")]


def test_page_text_keeps_an_article_under_many_addresses(spark):
    # Made-up hosts: one shows a single page, the other mostly copies of one.
    rows = [(n, f"https://one.example/{n}", PAGE.format(n=0)) for n in range(6)]
    rows += [(100 + n, f"https://most.example/{n}", PAGE.format(n=max(n - 30, 0))) for n in range(40)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    main = "Café {0}\n\nFirst line goes on\n\nSecond & last {0}"
    assert got == {**{n: "Told on every page\n\n" + main.format(0) for n in range(6)},
                   **{100 + n: main.format(max(n - 30, 0)) for n in range(40)}}


@pytest.mark.parametrize("around", [
    '<body class="no-sidebar">{}</body>', '<div class="elementor-widget">{}</div>', '<main id="search-results">{}</main>',
    '<article class="tag-ads">{}</article>', '<div class="has-sidebar"><article>{}</article></div><div>' + "Links " * 90 + "</div>"])
def test_names_around_the_main_text_do_not_remove_it(around):
    text = "Long enough to be the main text. " * 3
    page = around.format(f'<p>{text}</p><div class="ad">Buy</div><div id="comments"><article class="comment">Nice!</article></div>')
    assert [b for _, b, main in pages.blocks_of(page)[0] if main] == [text.strip()]


def test_parts_of_a_text_may_share_a_name():
    parts = [f"Part {n} of the text" for n in range(5)]
    page = "".join(f'<div class="builder-widget"><p>{p}</p></div>' for p in parts) + '<div class="sidebar widget">Links</div>'
    assert [text for _, text, main in pages.blocks_of(page)[0] if main] == parts


@pytest.mark.parametrize("page", [
    '<article><p>One</p><p><svg class="i"/>two</p></article>', "<article><title-card>One</title-card><p>two</p></article>",
    '<form action="/"><nav>Menu</nav><p>One</p><p>two</p></form>', '<article><p>One</p><p class="share-price">two</p></article>'])
def test_ordinary_pages_lose_no_text(page):
    assert [text for _, text, main in pages.blocks_of(page)[0] if main] == ["One", "two"]


def test_importance_is_the_entropy_over_different_pages(spark):
    # A made-up site: a heading of its own on every page, three slogans in turn, one line on all pages, and two copies.
    page = "<div class='h'>Page {0}</div><div class='s'>Slogan {1}</div><div class='n'>Same</div>"
    rows = [(n, f"https://site.example/{n}", page.format(n % 9, n % 9 % 3)) for n in range(11)]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("host", pages.page_host(F.col("url")))
    got = sorted((r.n_pages, round(r.importance, 6)) for r in pages.site_tree(frame).collect())
    entropy = lambda counts: sum(-c / 9 * math.log(c / 9) for c in counts) / math.log(9)
    assert got == sorted((9, round(entropy(c), 6)) for c in ([1] * 9, [3] * 3, [9]))
    assert {r.text for r in pages.main_text(frame).collect()} == {f"Page {n}\n\nSlogan {n % 3}" for n in range(9)}
