"""The codec for rank files against the tiktoken library."""

import base64
import random

import numpy as np
import pytest
import tiktoken

from tablekit.llm import ranked_bpe, tokens

FILE = tokens.tokenizer_path("byte_bpe_multi_50k.tiktoken")
ODD = [None, "", " ", "a", " a  b ", "\n\n a\tb", "I'll  don't 12 ½² x.", "a <|endoftext|> b", "a" * 5000, "日本語🎉 x,",
       "=" * 300, "\0 \x85 \x1c", "Жук жук", "слово " * 20_000]


@pytest.fixture(scope="module")
def library():
    with open(FILE, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=tokens.WORDS, mergeable_ranks=ranks, special_tokens={})


def test_ids_match_the_library(library):
    chance = random.Random(4)
    texts = [t or "" for t in ODD] + ["".join(chance.choice("ab \n'sélt1²=-.,\x1c\x85 жЖ語") for _ in range(30)) for _ in range(800)]
    codec = ranked_bpe.RankedCodec(FILE)
    ids = codec.ids(texts)
    assert ids == [library.encode_ordinary(t) for t in texts]
    assert [codec.bytes(i) for i in ids] == [t.encode() for t in texts]


def test_tokens_that_no_merge_reaches_still_stand_for_whole_words(tmp_path):
    # Made up: "abc" has neither "ab" nor "bc" to grow from.
    tokens_by_rank = [bytes([b]) for b in range(256)] + [b"abc", b"xy"]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(b"%s %d\n" % (base64.b64encode(t), i) for i, t in enumerate(tokens_by_rank)))
    assert ranked_bpe.RankedCodec(str(path)).ids(["abc", "abcabc", "xyx"]) == [[256], [*b"abcabc"], [257, *b"x"]]


def test_documents_survive_encoding_and_decoding(spark, library):
    rows = [(i, t, 1.5) for i, t in enumerate(ODD)] + [(None, "a b", 0.0), (3, "a", 0.0), (3, "a", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids double").repartition(3)
    got = sorted(((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded), r.n_tokens)
                  for r in ranked_bpe.encode_and_decode(docs, FILE).collect()), key=repr)
    ids = {t: library.encode_ordinary(t or "") for _, t, _ in rows}
    assert got == sorted(((i or -1, ids[t], (t or "").encode(), len(ids[t])) for i, t, _ in rows), key=repr)
    assert ranked_bpe.encode_and_decode(docs.limit(0), FILE).count() == 0
