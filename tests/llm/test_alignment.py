"""The alignment of two tokenizers against a plain version on whole texts."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablekit.llm import alignment, tokens
from tablekit.llm.bpe import BytePairCodec

FILES = tokens.tokenizer_path("byte_bpe_50k.tiktoken"), tokens.tokenizer_path("piece_bpe_32k.model")
ODD = [None, "", " ", "a", " a  b ", "\n\n a\tb", "I'll  don't 12 ½² x.", "a <|endoftext|> <s> b", "a▁b c", "日本語🎉 x,", "=" * 300,
       "\0 \x85 \x1c", "naïve Übergrößenträger, 1234 wörter! " * 60, "日本語" * 200, "word " * 700 + "▁", "x y " * 300,
       "x" + " " * 300_000 + "\n\ny"]


@pytest.fixture(scope="module")
def plain():
    """Ids and the bytes they stand for, by plain calls on whole texts."""
    first, second = Tokenizer.from_file(tokens.default_tokenizer()), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    codec = BytePairCodec(tokens.default_tokenizer())

    def spelt(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(text):
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        if not text or b"".join(map(spelt, b)) != (" " + text).encode():
            return []
        ends = [defaultdict(int), defaultdict(int)]
        for ids, size, into in ((a, lambda i: len(codec._bytes[i]), ends[0]), (b, lambda i: len(spelt(i)), ends[1])):
            at = 0
            for n, i in enumerate(ids):
                at += size(i)
                into[at] = n + 1
        out, before = [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            now = ends[0][end], ends[1][end]
            out.append((a[before[0]:now[0]], b[before[1]:now[1]]))
            before = now
        return out

    return groups


@pytest.mark.parametrize("range_size", [50, 32_768])
def test_scores_match_whole_texts(spark, plain, range_size):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "a b", ""), (3, "a", ""), (3, "a", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, groups string").repartition(3)
    aligned = alignment.align(docs, *FILES, range_size)
    got = alignment.link_scores(aligned, alignment.linked_pairs(aligned)).collect()

    groups = [(i, plain(t)) for i, t, _ in rows]
    counts = Counter((a[-1], b[-1]) for _, found in groups for a, b in found)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = []
    for i, found in groups:
        links = [(a[-1], b[-1]) for a, b in found]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        expected.append((i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
                         sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), text))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_fragments_join_in_any_order():
    chance = np.random.default_rng(5)
    a_ends, b_ends = (np.unique(chance.integers(1, 400, n)) for n in (90, 120))
    a, b = np.arange(len(a_ends)), np.arange(len(b_ends))
    piece = lambda start, end: alignment.Fragment.of(a, b, a_ends, b_ends, start, end)
    same = lambda x, y: all(np.array_equal(p, q) for p, q in zip(x, y))
    for _ in range(200):
        one, two = sorted(chance.integers(0, 401, 2).tolist())
        first, second, third = piece(0, one), piece(one, two), piece(two, 400)
        assert same(first.then(second).then(third), piece(0, 400)) and same(first.then(second.then(third)), piece(0, 400))


def test_an_empty_table_aligns_to_an_empty_one(spark):
    aligned = alignment.align(spark.createDataFrame([], "doc_id bigint, text string"), *FILES)
    assert alignment.link_scores(aligned, alignment.linked_pairs(aligned)).count() == 0
