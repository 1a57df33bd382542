import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from saltmarsh.llm.common import fold
from saltmarsh.llm.languages import best_labels, label_languages, learn_languages

SCHEMA = "doc_id long, text string, lang string, spans string"
# Sentences written for this test.
ENGLISH = "the weather was cold and the children walked along the river with their dog"
GERMAN = "das Wetter war kalt und die Kinder gingen mit ihrem Hund am Fluss entlang"
RUSSIAN = "погода была холодной и дети шли вдоль реки со своей собакой"


def test_labels_match_every_sequence_tried():
    draw = np.random.default_rng(1)
    scores = [draw.normal(0, 3, (n, 3)) for n in (5, 0, 1, 6, 3)]
    for own, label in zip(scores, best_labels(scores, 2.0)):
        value = lambda seq: sum(own[i, x] for i, x in enumerate(seq)) - 2.0 * sum(a != b for a, b in zip(seq, seq[1:]))
        assert len(label) == len(own)
        assert value(label) == pytest.approx(max(map(value, itertools.product(range(3), repeat=len(own)))))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, t, l, None) for i, (t, l) in enumerate([(ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru")] * 5)]
    rows += [(90, None, "en", None), (91, ENGLISH, None, None), (None, ENGLISH, "de", None)]
    return learn_languages(spark.createDataFrame(rows, SCHEMA))


def test_spans_of_a_mixed_text(spark, model):
    parts = [ENGLISH, GERMAN, RUSSIAN]
    rows = label_languages(spark.createDataFrame([(1, ". ".join(parts), "x", "old")], SCHEMA), model).collect()
    text, spans = ". ".join(parts), rows[0].spans
    assert [s.language for s in spans] == ["en", "de", "ru"]
    assert [text[s.start : s.end] for s in spans] == parts


def test_odd_rows(spark, model):
    rows = [(1, None, "", ""), (2, "", "", ""), (3, "12 !? 🙂", "", ""), (4, "中文", "", ""), (5, (GERMAN + " ") * 5000, "", ""), (None, ENGLISH, None, None), (6, "İ", "", "")]
    docs = spark.createDataFrame(rows + rows[-2:-1], SCHEMA)
    got = label_languages(docs, model)
    assert got.columns == ["doc_id", "lang", "language", "share", "spans"]
    found = {r.doc_id: (r.language, r.share) for r in got.collect()}
    assert got.count() == 8 and found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[5] == ("de", 1.0) and found[None] == ("en", 1.0) and found[4][0] in ("de", "en", "ru")
    nothing = learn_languages(docs.limit(0))
    assert {r.language for r in label_languages(docs, nothing).collect()} == {"und"}
    assert label_languages(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = learn_languages(docs.filter(fold("doc_id", 5) != 0))
    held_out = label_languages(docs.filter((fold("doc_id", 5) == 0) & F.col("lang").isNotNull()), model)
    assert held_out.select(F.avg((F.col("lang") == F.col("language")).cast("int"))).first()[0] > 0.97
