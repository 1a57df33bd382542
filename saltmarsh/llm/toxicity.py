"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and their beginnings, hashed into a fixed range. The model adds a
weight for each term present and, for each two terms present, the product of their learned
factors, so a pair can count for more, or less, than its parts: an insult beside the mention of
a group, say. It is learned from a bounded sample of labelled rows; scoring reads every text.
"""

from __future__ import annotations

import dataclasses
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltmarsh.llm.common import bounded_sample, map_texts, saved

TERM_BITS = 22
BEGINNINGS = (4, 5, 6)
# Labelled documents to learn from, and hashed terms in all of them: the driver holds no more.
SAMPLE_ROWS, SAMPLE_TERMS = 20_000, 24_000_000
FACTORS = 8
# Spread of the factors before learning, and the length that factors reach only by learning.
FACTOR_START, FACTOR_LEARNED = 0.01, 0.06
THRESHOLD = 0.3
_WORD = re.compile(r"\w+")


def word_terms(word: str) -> list[int]:
    """Hashes of a word and of its beginnings."""
    forms = [f"={word}", *(word[:n] for n in BEGINNINGS if len(word) >= n)]
    return [zlib.crc32(f.encode("utf-8", "surrogatepass")) >> 32 - TERM_BITS for f in forms]


@dataclasses.dataclass
class FactorizationMachine:
    """``terms`` are the hashes that have a weight; all others count nothing."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, present: np.ndarray) -> float:
        """Probability of toxicity given the places in ``terms`` of the terms present."""
        own = self.factors[present]
        z = self.bias + self.weights[present].sum() + ((own.sum(axis=0) ** 2).sum() - (own**2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(toxic: np.ndarray, terms: np.ndarray, sizes: np.ndarray, factors: int = FACTORS, epochs: int = 20, seed: int = 0) -> FactorizationMachine:
    """Learn from rows with labels ``toxic``; ``terms`` joins the hashes of each, ``sizes`` many for a row.

    Every term gets a weight and factors. Each weight has its own AdaGrad step and an L1 penalty of
    about one row, which a term of a single row can't outweigh. The factors share one step: those
    of terms that many rows support grow first, so pairs are found among any number of rare terms.
    Terms that end without a weight and with factors no longer than at the start are left out.
    """
    share = (toxic.sum() + 0.01) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    toxic, sizes = toxic[sizes > 0].astype(np.float32), sizes[sizes > 0]
    seen = np.zeros(1 << TERM_BITS, bool)
    seen[terms] = True
    known = np.flatnonzero(seen).astype(np.int32)
    place, ends = np.cumsum(seen, dtype=np.int32) - 1, np.cumsum(sizes)
    draw = np.random.default_rng(seed)
    weights, v = np.zeros(len(known), np.float32), draw.normal(0, FACTOR_START, (factors, len(known))).astype(np.float32)
    dealt = np.array_split(draw.permutation(len(toxic)), max(1, len(toxic) // 128)) if len(toxic) else []
    # Batches are parts of two large blocks, which the system gets back whole. Arrays of their own would leave the
    # process with gaps. The terms of each batch make way for their places among its different terms.
    places = np.concatenate([terms[:0], *(terms[ends[i] - sizes[i] : ends[i]] for rows in dealt for i in rows)])
    del terms
    different, start, filled = np.empty(len(places), np.int32), 0, 0
    batches, held = [], np.zeros(len(known), np.float32)
    for rows in dealt:
        at = places[start : start + sizes[rows].sum()]
        found, at[:] = np.unique(at, return_inverse=True)
        own = different[filled : filled + len(found)]
        own[:] = place[found]
        held[own] += 1
        batches.append((toxic[rows], own, at, sizes[rows]))
        start, filled = start + len(at), filled + len(own)
    del seen, place
    bias_total, v_total, totals = 1e-6, 1e-4, np.full_like(weights, 1e-6)
    for _ in range(epochs):
        for i in draw.permutation(len(batches)):
            label, own, at, size = batches[i]
            starts = np.cumsum(size) - size
            by_row = lambda x: np.add.reduceat(x[at], starts)
            by_term = lambda x: np.bincount(at, np.repeat(x, size), len(own)).astype(np.float32)
            w, u = weights[own], v[:, own]
            both = np.array([by_row(f) for f in u])
            z = bias + by_row(w) + ((both**2).sum(axis=0) - by_row((u**2).sum(axis=0))) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label) / len(label)
            step = by_term(error)
            v_step = np.array([by_term(error * f) for f in both]) - u * step
            bias_total += error.sum() ** 2
            v_total += float((v_step**2).sum())
            totals[own] += step**2
            bias -= 0.3 * error.sum() / np.sqrt(bias_total)
            v[:, own] = u * (1 - 1e-3) - 0.5 * v_step / np.sqrt(v_total)
            rate = 0.3 / np.sqrt(totals[own])
            w -= rate * step
            # A term pays in its own batches for those that lack it.
            weights[own] = np.sign(w) * np.maximum(np.abs(w) - rate * len(batches) / held[own] / len(toxic), 0)
    learned = (weights != 0) | ((v**2).sum(axis=0) > FACTOR_LEARNED**2)
    return FactorizationMachine(known[learned], float(bias), weights[learned], np.ascontiguousarray(v.T[learned]))


def _present():
    known: dict[str, list[int]] = {}

    def work(texts: list) -> dict[str, pa.Array]:
        known.clear()
        out = []
        for text in texts:
            terms: set[int] = set()
            for word in set(_WORD.findall((text or "").lower())):
                if word not in known:
                    known[word] = word_terms(word)
                terms.update(known[word])
            out.append(sorted(terms))
        return {"terms": pa.array(out, pa.list_(pa.int32()))}

    return work


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
    sample_rows: int = SAMPLE_ROWS, sample_terms: int = SAMPLE_TERMS,
) -> FactorizationMachine:
    """Fit the model to at most ``sample_rows`` labelled documents, chosen by the hash of their id.

    A document with several labels counts as toxic if any says so; NULL ids and labels are
    ignored, and so are all but one text of an id. All terms of these documents are learned from; with more
    than ``sample_terms`` in all, documents are left out from the end of that order. Without labels
    every text scores near 0.
    """
    one = labels.filter(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull())
    one = one.groupBy(F.col(doc_id).alias("labelled")).agg((F.max(toxic) > 0).cast("int").alias("label"))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = rows.join(F.broadcast(bounded_sample(one, "labelled", sample_rows)), F.col("id") == F.col("labelled"))
    rows = map_texts(rows.select("id", "label", "text"), _present, "terms array<int>")
    rows = saved(rows.groupBy("id", "label").agg(F.min("terms").alias("terms")), "toxicity-sample")
    # At most ``sample_rows`` sizes, so one task may add them up.
    order = Window.orderBy(F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = rows.select(F.col("id").alias("taken"), F.sum(F.size("terms")).over(order).alias("so_far")).filter(F.col("so_far") <= sample_terms)
    rows = rows.join(F.broadcast(taken), F.col("id") == F.col("taken")).select("label", "terms")
    # The order of the rows decides the batches, so it must not depend on how they were read.
    found = rows.orderBy(F.xxhash64("label", "terms")).toArrow()
    label, sizes = found["label"].to_numpy(), pc.list_value_length(found["terms"]).to_numpy()
    terms = [np.concatenate([np.empty(0, np.int32), *(c.flatten().to_numpy() for c in found["terms"].chunks)])]
    # Only one copy of the terms stays, and ``fit`` lets go of it once they are dealt to batches.
    del found
    pa.default_memory_pool().release_unused()
    return fit(label, terms.pop(), sizes)


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Replace the text of every row by ``score``, the probability that it is toxic, or add it with ``keep_text``.

    The whole text counts. A NULL or empty text gets the score of a text without known terms.
    The other columns pass; a column already named ``score`` is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shipped.value
        place = np.full(1 << TERM_BITS, -1, np.int32)
        place[model.terms] = np.arange(len(model.terms))
        known: dict[str, tuple[int, ...]] = {}

        def work(texts: list) -> dict[str, pa.Array]:
            if len(known) > 200_000:
                known.clear()
            scores = []
            for text in texts:
                present: set[int] = set()
                for word in set(_WORD.findall((text or "").lower())):
                    if (own := known.get(word)) is None:
                        own = known[word] = tuple(int(p) for p in place[word_terms(word)] if p >= 0)
                    present.update(own)
                scores.append(model.score(np.array(sorted(present), np.intp)))
            return {"score": pa.array(scores, pa.float64())}

        return work

    return map_texts(docs.drop("score"), make, "score double", text, keep_text)


def without_toxic(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``THRESHOLD`` or more, learning from ``labels``."""
    model = learn_toxicity(docs, labels, doc_id, text)
    # The driver held the sample in Arrow's memory, which later stages need for other things.
    pa.default_memory_pool().release_unused()
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    # The text travels once, beside its row, and returns to its place there.
    rows = rows.withColumn("row", F.col("row").withField(text, F.lit(None).cast("string")))
    clean = toxicity_scores(rows, model, keep_text=True).filter(F.col("score") < THRESHOLD)
    return clean.select(F.col("row").withField(text, F.col("text")).alias("row")).select("row.*")
