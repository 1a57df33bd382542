import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from saltmarsh.llm import ngram_model
from saltmarsh.llm.common import fold
from saltmarsh.llm.ngram_model import cells, mixture, score_texts

SCHEMA = "doc_id long, text string, block string, score int"


def words(text):
    return (text or "").encode().lower().split() + [None]


def pairs(tokens):
    return list(zip([None, *tokens], tokens))


def brute_force(rows, learned, deleted):
    """The same model from plain counters: rows of n_tokens, n_known, train_tokens, base_score, score."""
    def counts(ids):
        texts = [words(t) for i, t, *_ in rows if i in ids]
        return Counter(w for t in texts for w in t), Counter(p for t in texts for p in pairs(t))

    one, two = counts(learned)
    some, some_two = counts(learned - deleted)
    total, known, rest = sum(one.values()), len(one), sum(some.values())
    held_out = [p for i, t, *_ in rows if i in deleted for p in pairs(words(t))]
    context = np.array([some[h] for h, _ in held_out])
    found = cells(context, np.array([some_two[p] for p in held_out]) / np.maximum(context, 1), np.array([some[w] for _, w in held_out]) / rest)
    weights = mixture(*np.unique(found, return_counts=True), known)
    out = {}
    for i, t, *_ in rows:
        tokens = words(t)
        score = 0
        for h, w in pairs(tokens):
            a, b, c = weights[min(math.ceil(math.log2(one[h] + 1)), len(weights) - 1)]
            score += math.log10(a * two[h, w] / max(one[h], 1) + b * one[w] / total + c / (known + 1))
        base = sum(math.log10((one[w] + 1) / (total + known + 1)) for w in tokens)
        out[i] = (len(tokens), sum(one[w] > 0 for w in tokens), total, pytest.approx(base), pytest.approx(score))
    return out


def test_scores_match_plain_counters(spark, monkeypatch):
    """Made-up texts in which most words follow from the one before; several blocks and hash ranges."""
    monkeypatch.setattr(ngram_model, "BLOCK_ROWS", 40)
    monkeypatch.setattr(ngram_model, "RANGE_BYTES", 5000)
    draw = random.Random(9)
    rows = []
    for i in range(300):
        text, word = [], draw.randrange(50)
        for _ in range(draw.choice([1, 10, 60])):
            text.append(draw.choice(["W", "w"]) + str(word))
            word = (word * 7 + 1) % 50 if draw.random() < 0.8 else draw.randrange(60)
        rows.append((i, draw.choice([" ", "\n", "\t "]).join(text), "b", 1))
    rows += [(900, None, "b", 1), (901, "", "b", 1), (902, "unseen Wörter É " * 9000, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    learn = fold("doc_id", 7) != 2
    learned = {r[0] for r in docs.filter(learn).select("doc_id").collect()}
    is_deleted = F.pmod(F.xxhash64(F.lit("deleted"), "doc_id"), F.lit(ngram_model.DELETED)) == 0
    deleted = {r[0] for r in docs.filter(learn & is_deleted).select("doc_id").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in score_texts(docs, learn).collect()}
    assert got == brute_force(rows, learned, deleted)
    assert sum(got[i][4] for i in got if i not in learned) > sum(got[i][3] for i in got if i not in learned)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "", 0), (1, "a b", "", 0), (None, "a c", "", 0), (2, None, None, None)], SCHEMA)
    rows = score_texts(docs, F.col("doc_id") == 1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(0, 3, 2, 6), (1, 3, 3, 6), (1, 3, 3, 6), (2, 1, 1, 6)]
    nothing = score_texts(docs, F.lit(False)).collect()
    assert len(nothing) == 4 and all(r.base_score == 0 and r.n_known == 0 and np.isfinite(r.score) for r in nothing)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
