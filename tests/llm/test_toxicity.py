import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from saltmarsh.llm import toxicity
from saltmarsh.llm.common import fold
from saltmarsh.llm.toxicity import learn_toxicity, toxicity_scores, without_toxic

SCHEMA = "doc_id long, text string, score string, label int"


def made_up(n, seed=1, others=60, length=20):
    """Invented texts: "grib" is bad only beside "tarns", and "vosk" only beside "ulmen"."""
    draw = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        insult, group = draw.choice(["grib", "vosk"]), draw.choice(["tarns", "ulmen"])
        words = draw.choices([f"word{j}" for j in range(others)], k=length) + [insult, group]
        draw.shuffle(words)
        docs.append((i, " ".join(words), None, 0))
        labels.append((i, int((insult, group) in {("grib", "tarns"), ("vosk", "ulmen")}), "n"))
    return docs, labels


def test_pairs_of_terms_are_learned(spark):
    docs, labels = made_up(3000)
    docs, labels = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    model = learn_toxicity(docs, labels.filter(fold("doc_id", 4) != 2))
    held_out = toxicity_scores(docs.filter(fold("doc_id", 4) == 2), model).join(labels, "doc_id")
    right = held_out.select(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_pairs_are_learned_among_many_terms(spark):
    docs, labels = made_up(3000, others=20_000, length=60)
    docs, labels = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    model = learn_toxicity(docs, labels.filter(fold("doc_id", 4) != 2))
    held_out = toxicity_scores(docs.filter(fold("doc_id", 4) == 2), model).join(labels, "doc_id")
    right = held_out.select(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_rows(spark):
    docs, labels = made_up(400)
    docs += [(1000, None, "s", None), (1001, "", "s", None), (None, "grib tarns", "s", None), (1002, "x " * 50_000 + "grib tarns", "s", 1)] + docs[:1]
    labels += [(None, 1, ""), (3, None, ""), (3, 1, ""), (5000, 1, "")]
    docs, labels = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    model = learn_toxicity(docs, labels)
    scored = toxicity_scores(docs, model)
    assert scored.columns == ["doc_id", "label", "score"] and scored.count() == 405
    assert scored.filter("score IS NULL OR score < 0 OR score > 1").count() == 0
    left = without_toxic(docs, labels)
    assert left.columns == docs.columns and 0 < left.count() < 405


def test_without_labels_or_rows(spark):
    docs, labels = made_up(20)
    docs, labels = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    assert without_toxic(docs, labels.limit(0)).count() == 20
    assert without_toxic(docs.limit(0), labels).count() == 0
    one_kind = learn_toxicity(docs, labels.withColumn("toxic", F.lit(0)))
    assert np.isfinite(one_kind.weights).all()


def test_held_out_accuracy(spark, data_dir):
    """On documents not used for learning, most toxic ones are found and few others."""
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = learn_toxicity(docs, labels.filter(fold("doc_id", 4) != 2))
    rows = toxicity_scores(docs.filter(fold("doc_id", 4) == 2).select("doc_id", "text"), model).join(labels, "doc_id").collect()
    hit = {(r.toxic, r.score >= 0.3): 0 for r in rows}
    for r in rows:
        hit[r.toxic, r.score >= 0.3] += 1
    assert hit[1, True] > 0.88 * (hit[1, True] + hit.get((1, False), 0)), hit
    assert hit.get((0, True), 0) < 0.01 * hit[0, False], hit


def test_the_sample_is_bounded(spark):
    docs, labels = made_up(300)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    once = learn_toxicity(spark.createDataFrame(docs, SCHEMA), labels)
    # One id that many rows repeat counts once.
    again = learn_toxicity(spark.createDataFrame(docs + docs[:1] * 500, SCHEMA), labels)
    assert np.array_equal(once.terms, again.terms) and np.allclose(once.weights, again.weights)
    few = learn_toxicity(spark.createDataFrame(docs, SCHEMA), labels, sample_terms=200)
    assert 0 < len(few.terms) <= 200


def test_sample_is_held_once_while_learning(spark, monkeypatch):
    # Made-up documents of 200 different words each.
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.expr("array_join(transform(sequence(1, 200), n -> concat('word', id * 200 + n)), ' ')").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    before, seen, real = pa.total_allocated_bytes(), [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda label, terms, sizes: seen.append((pa.total_allocated_bytes() - before, terms.nbytes)) or real(label, terms, sizes))
    toxicity.learn_toxicity(docs, labels)
    ((held, needed),) = seen
    assert needed > 300 * 200 * 4 and held < needed / 10
