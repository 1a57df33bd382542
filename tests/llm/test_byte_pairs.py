import random

import pytest

from saltmarsh.llm.byte_pairs import decode, encode, encoding, read_ranks

SCHEMA = "doc_id long, text string, n int, k string"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def check(spark, ranks, texts, **sizes):
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    made = decode(encode(spark.createDataFrame(rows, SCHEMA), ranks, **sizes), ranks)
    assert made.columns == ["doc_id", "n", "k", "ids", "decoded"]
    got = {r.doc_id: (r.ids, bytes(r.decoded)) for r in made.collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i] == (encoding(ranks).encode_ordinary(t or ""), (t or "").encode()), t


def test_chunked_texts_equal_texts_encoded_whole(spark, ranks):
    """Made-up strings dense in what the split pattern treats specially."""
    draw = random.Random(8)
    parts = [" ", "  ", "\n", "\t", "'", "'s", "'re", "ll", "l", "'d", "r", "e", "a", "12", "3", "!", "?!", "é", "ß", "ь", "中", "🙂", " ", "\x1f"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 120))) for _ in range(400)]
    check(spark, ranks, texts, chunk_chars=30, overlap_chars=12)


def test_odd_texts(spark, ranks):
    check(spark, ranks, [None, "", "a" * 1000, " " * 1000, "word " * 30_000, "x" * 500 + " y" * 500, "<|endoftext|>"], chunk_chars=300, overlap_chars=40)


def test_repeated_rows_and_empty_table(spark, ranks):
    docs = spark.createDataFrame([(1, "some words " * 20, 1, None)] * 3 + [(None, None, None, None)], SCHEMA)
    assert encode(docs, ranks, chunk_chars=50, overlap_chars=20).count() == 4
    assert encode(docs.limit(0), ranks).count() == 0
