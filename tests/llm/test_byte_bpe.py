"""The encoder against tiktoken, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import Row

from llm.rows import corpus, frame
from logweave.llm.byte_bpe import SPLIT, ByteBpe, decoder, encode_texts, read_ranks, round_trip

PIECES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "　", " ", "a", "the", "ing", "S", "'s", "'ll", "é", "\U0001f600"]
PIECES += ["1", "12", "%", "!!", "́", "ß", " \n", "​", "\x00", "zx", "Qu", "aaaa"]


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def vocabulary(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{request.param}.tiktoken")


@pytest.fixture(scope="module")
def both(vocabulary):
    bpe = ByteBpe(read_ranks(vocabulary))
    return bpe, tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})


def test_random_strings(both):
    bpe, expected = both
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 20)))
        ids = bpe.encode(text).tolist()
        assert ids == expected.encode_ordinary(text), repr(text)
        assert bpe.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 30_000, "ab" * 9000, " " * 9000, "=-" * 5000 + "x", "é" * 9000, "thethe" * 5000])
def test_long_pieces(both, text):
    bpe, expected = both
    assert bpe.encode(text).tolist() == expected.encode_ordinary(text)


def test_columns(spark, both, vocabulary):
    bpe, expected = both
    rows = corpus(5)
    out = encode_texts(frame(spark, rows), vocabulary=vocabulary)
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "token_ids"]
    got = out.withColumn("bytes", decoder(spark, vocabulary)("token_ids")).collect()
    again = frame(spark, rows).select("doc_id", round_trip(spark, vocabulary)("text").alias("r")).select("doc_id", "r.*").collect()
    assert sorted(map(repr, again)) == sorted(repr(Row(doc_id=r.doc_id, ids=r.token_ids, decoded=r.bytes)) for r in got)
    text = {r[0]: r[1] for r in rows}
    for r in got:
        if text[r.doc_id] is None:
            assert r.token_ids is None and r.bytes is None
        else:
            assert r.token_ids == expected.encode_ordinary(text[r.doc_id])
            assert bytes(r.bytes) == text[r.doc_id].encode()
    assert encode_texts(frame(spark, []), vocabulary=vocabulary).collect() == []
