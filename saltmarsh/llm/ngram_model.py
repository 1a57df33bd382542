"""Log probabilities of texts under a word bigram model with deleted interpolation.

The probability of a word mixes its share among the words that followed the same context, its
share among all words, and an equal share for every known word and one unknown. The weights of
the mixture depend on how often the context occurred. They are learned by expectation-maximisation
on texts that are deleted from the counts for that purpose; final scores use all counts.

Documents are handled in blocks. Each block asks for the distinct words and word pairs that it
holds, adding how often it holds them; the asked keys meet by hash range, where the counts of all
blocks are summed and sent back. So one shuffle both counts the corpus and looks the counts up, and
a frequent word costs one entry a block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltmarsh.llm.common import saved

# Words hold no space, so this stands for the end of a text and, as a context, for its beginning.
_END = b" end"
BLOCK_ROWS, BLOCK_BYTES = 2000, 4_000_000
# Bytes of text whose words and pairs are counted in one group.
RANGE_BYTES = 24_000_000
# Bytes of a pair's hash that travel. Within one range, some three pairs in a million share them.
PAIR_BYTES = 5
# One text in so many is deleted from the counts to learn the weights.
DELETED = 8
# Levels of context frequency, and the logarithmic steps to which shares are rounded for learning.
LEVELS, STEPS, STEP = 32, 128, 0.2
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, an end after each, and the number of tokens of each."""
    split = [t.lower().split() + [_END] for t in texts]
    sizes = np.array([len(s) for s in split])
    return pd.util.hash_array(np.array([w for s in split for w in s], dtype=object), categorize=False), sizes


def pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before; the end of the text before opens the next."""
    mixed = np.concatenate([words[-1:], words[:-1]]) * _A + words
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _B
    return mixed ^ (mixed >> np.uint64(32))


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where the sorted 64-bit ``keys`` pass from one of ``ranges`` equal hash ranges to the next."""
    return np.searchsorted(keys >> np.uint64(32), np.array([-(-(i << 32) // ranges) for i in range(ranges + 1)], np.uint64))


def _pack(values: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of each 64-bit value."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _unpack(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return out.view("<u8").ravel()


def _small(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.astype("<i8").tobytes(), 1)


def _large(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<i8")


def _blocks(docs: DataFrame, doc_id: str, text: str, learn: Column) -> DataFrame:
    """Documents in blocks, those deleted from the counts apart from the others.

    Blocks are written before use, so a repeated task sees the same ones.
    """
    learn = F.coalesce(learn, F.lit(False))
    rows = docs.select(F.col(doc_id).alias("id"), learn.alias("learn"), F.col(text).alias("text"))
    deleted = F.col("learn") & (F.pmod(F.xxhash64(F.lit("deleted"), "id"), F.lit(DELETED)) == 0)

    def run(batches):
        held, size = {False: [], True: []}, {False: 0, True: 0}

        def block(key: bool) -> pa.RecordBatch:
            ids, learned, texts = zip(*held[key])
            held[key], size[key] = [], 0
            columns = {
                "deleted": pa.array([key]),
                "ids": pa.array([ids], pa.list_(kind)),
                "learn": pa.array([learned], pa.list_(pa.bool_())),
                "texts": pa.array([zstandard.compress(b"".join(texts), 3)]),
                "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
            }
            return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

        for batch in batches:
            kind = batch.schema.field("id").type
            for i, learned, key, text in zip(*(batch.column(c).to_pylist() for c in ("id", "learn", "deleted", "text"))):
                text = (text or "").encode("utf-8", "surrogatepass")
                held[key].append((i, learned, text))
                size[key] += len(text)
                if len(held[key]) >= BLOCK_ROWS or size[key] >= BLOCK_BYTES:
                    yield block(key)
        for key in (False, True):
            if held[key]:
                yield block(key)

    id_type = rows.schema["id"].dataType.simpleString()
    made = rows.withColumn("deleted", deleted & F.col("id").isNotNull()).mapInArrow(
        run, f"deleted boolean, ids array<{id_type}>, learn array<boolean>, texts binary, sizes array<long>"
    )
    return saved(made.withColumn("block", F.monotonically_increasing_id()), "blocks")


class _Block:
    """The tokens of one block with its distinct words and pairs, in the order of their hashes."""

    def __init__(self, row: dict):
        data, ends = zstandard.decompress(row["texts"]), np.cumsum(row["sizes"])
        self.words, self.sizes = tokens([data[e - n : e] for e, n in zip(ends, row["sizes"])])
        self.word_keys, self.word_at = np.unique(self.words, return_inverse=True)
        self.pair_keys, self.pair_at = np.unique(pairs(self.words), return_inverse=True)
        self.learned = np.repeat(np.array(row["learn"]), self.sizes)

    def asked(self, ranges: int):
        """The keys of each hash range that has any, with how often the learned texts hold them."""
        sides = []
        for keys, at, size in ((self.word_keys, self.word_at, 8), (self.pair_keys, self.pair_at, PAIR_BYTES)):
            sides.append((keys, np.bincount(at, self.learned, len(keys)).astype(np.int64), _cuts(keys, ranges), size))
        for i in np.flatnonzero(np.diff(sides[0][2]) + np.diff(sides[1][2])):
            yield int(i), [part for keys, n, cut, size in sides for part in (_pack(keys[cut[i] : cut[i + 1]], size), _small(n[cut[i] : cut[i + 1]]))]

    def chances(self, answers: list[dict], kind: str, total: int) -> tuple[np.ndarray, ...]:
        """For each token: its count, its context's, and its share after that context and among all words."""
        word = np.concatenate([_large(a[f"word_{kind}"]) for a in answers])[self.word_at]
        pair = np.concatenate([_large(a[f"pair_{kind}"]) for a in answers])[self.pair_at]
        context = np.concatenate([word[-1:], word[:-1]])
        return word, context, pair / np.maximum(context, 1), word / max(total, 1)


def _ask(blocks: DataFrame, ranges: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for row in _rows(batch):
                asked = list(_Block(row).asked(ranges))
                columns = [pa.array(c, pa.binary()) for c in zip(*(parts for _, parts in asked))]
                n = len(asked)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in asked], pa.int64()), pa.array([row["block"]] * n, pa.int64()), pa.array([row["deleted"]] * n), *columns],
                    names=["range", "block", "deleted", "words", "word_n", "pairs", "pair_n"],
                )

    return blocks.mapInArrow(run, "range long, block long, deleted boolean, words binary, word_n binary, pairs binary, pair_n binary")


def _rows(batch: pa.RecordBatch):
    """The rows of a batch, one at a time."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _count(table: pa.Table) -> pa.Table:
    """Sum the counts of one hash range over all blocks and answer each of them in its own order.

    ``all`` counts every learned text, ``rest`` leaves out the deleted ones.
    """
    deleted = np.array(table.column("deleted").to_pylist())
    out = {"block": table.column("block"), "range": table.column("range"), "deleted": table.column("deleted")}
    for name, size in (("word", 8), ("pair", PAIR_BYTES)):
        keys = [_unpack(k, size) for k in table.column(f"{name}s").to_pylist()]
        lengths = np.array([len(k) for k in keys])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.concatenate([_large(c) for c in table.column(f"{name}_n").to_pylist()])
        every = np.bincount(at, n, len(distinct)).astype(np.int64)
        rest = every - np.bincount(at, n * np.repeat(deleted, lengths), len(distinct)).astype(np.int64)
        cuts = np.cumsum(lengths) - lengths
        spans = [at[a : a + n] for a, n in zip(cuts, lengths)]
        out[f"{name}_all"] = pa.array([_small(every[s]) for s in spans], pa.binary())
        out[f"{name}_rest"] = pa.array([_small(rest[s]) if d else None for s, d in zip(spans, deleted)], pa.binary())
        if name == "word":
            # Totals of the range stand in its first row.
            for column, value in (("total", every.sum()), ("known", (every > 0).sum()), ("total_rest", rest.sum())):
                out[column] = pa.array([int(value)] + [0] * (len(keys) - 1), pa.int64())
    return pa.table(out)


ANSWERS = (
    "block long, range long, deleted boolean, word_all binary, word_rest binary, total long, known long, total_rest long, pair_all binary, pair_rest binary"
)


def _answered(blocks: DataFrame, answers: DataFrame, kind: str) -> DataFrame:
    """Each block with its answers, in the order of the hash ranges."""
    parts = F.sort_array(F.collect_list(F.struct("range", f"word_{kind}", f"pair_{kind}")))
    return blocks.join(answers.groupBy("block").agg(parts.alias("answers")), "block")


def _level(context: np.ndarray) -> np.ndarray:
    """How frequent a context is: 0 if unseen, then one level for each doubling."""
    return np.minimum(np.ceil(np.log2(context + 1)), LEVELS - 1).astype(np.int64)


def cells(context: np.ndarray, after: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Number of the cell for tokens of about equal chances: by context level and both shares."""
    step = lambda p: np.where(p > 0, 1 + np.minimum(-np.log(np.maximum(p, 1e-30)) / STEP, STEPS - 2), 0).astype(np.int64)
    return (_level(context) * STEPS + step(after)) * STEPS + step(among)


def mixture(cell: np.ndarray, n: np.ndarray, known: int, rounds: int = 60) -> np.ndarray:
    """Weights by context level of the three shares, by expectation-maximisation over counted cells."""
    level = cell // STEPS**2
    share = lambda i: np.where(i > 0, np.exp(-(i - 0.5) * STEP), 0.0)
    chances = np.stack([share(cell // STEPS % STEPS), share(cell % STEPS), np.full(len(cell), 1 / (known + 1))], axis=1)
    weights = np.full((LEVELS, 3), 1 / 3)
    for _ in range(rounds):
        part = weights[level] * chances
        part *= (n / part.sum(axis=1))[:, None]
        # One token more for each share keeps every weight above zero.
        sums = np.stack([np.bincount(level, part[:, k], LEVELS) for k in range(3)], axis=1) + 1
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text; the rows where ``learn`` holds are learned from.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one row per input row.
    Tokens are the words, split at ASCII white space with A-Z in lower case, and one end, so a NULL
    or empty text has one. ``n_known`` of them occur in the ``train_tokens`` learned tokens.
    ``base_score`` uses word counts alone, plus one for each word; ``score`` is that of the mixture.
    Repeated rows count each; a NULL id, or a NULL ``learn``, changes nothing else.
    """
    blocks = _blocks(docs, doc_id, text, learn)
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    answers = saved(_ask(blocks, ranges).groupBy("range").applyInArrow(_count, ANSWERS), "ngram-counts")
    total, known, total_rest = (x or 0 for x in answers.agg(F.sum("total"), F.sum("known"), F.sum("total_rest")).first())

    def tally(batches):
        for batch in batches:
            for row in _rows(batch):
                _, context, after, among = _Block(row).chances(row["answers"], "rest", total_rest)
                cell, n = np.unique(cells(context, after, among), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n.astype(np.int64))], names=["cell", "n"])

    held_out = _answered(blocks.filter("deleted"), answers.filter("deleted"), "rest").mapInArrow(tally, "cell long, n long")
    counted = held_out.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = mixture(counted["cell"].to_numpy(np.int64), counted["n"].to_numpy(np.int64), known)

    def score(batches):
        for batch in batches:
            for row in _rows(batch):
                block = _Block(row)
                word, context, after, among = block.chances(row["answers"], "all", total)
                mix = weights[_level(context)]
                chance = mix[:, 0] * after + mix[:, 1] * among + mix[:, 2] / (known + 1)
                start = np.cumsum(block.sizes) - block.sizes
                columns = {
                    "doc_id": pa.array(row["ids"], batch.schema.field("ids").type.value_type),
                    "n_tokens": pa.array(block.sizes.astype(np.int64)),
                    "n_known": pa.array(np.add.reduceat((word > 0).astype(np.int64), start)),
                    "train_tokens": pa.array([total] * len(start), pa.int64()),
                    "base_score": pa.array(np.add.reduceat(np.log10((word + 1) / (total + known + 1)), start)),
                    "score": pa.array(np.add.reduceat(np.log10(chance), start)),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    id_type = docs.schema[doc_id].dataType.simpleString()
    return _answered(blocks, answers, "all").mapInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
