"""Mine hard negatives: for an anchor and a positive, close vectors that carry another label.

Vectors are rotated at random and reduced to one bit a dimension, then what the code leaves is coded
again. Each keeps its length along every code and that of the rest. Counting common bits with the
anchor's rotated, coarsely quantised coordinates estimates the inner product of the two, and the
Cauchy-Schwarz inequality bounds what the rest can add or take away. These intervals always hold, so a
vector whose interval misses is skipped for certain; the others are scored in whole numbers. Results
are exact, whatever the rotations.

The anchors are compared with all rows block by block. Labels play no part in how blocks are cut, so
neither a common label nor a common vector makes one task larger than the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltmarsh.llm.common import saved

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative scores between these percentages of its positive's score.
SHARE = (50, 95)
# Vectors of a block, and bytes that they may take.
BLOCK_ANCHORS, BLOCK_ROWS, BLOCK_BYTES = 512, 4096, 16_000_000
# Codes of a vector: each leaves about 0.6 of the length before it. Bits of an anchor's coordinates.
CODES, PLANES = 4, 7
# With squared lengths under this bound every score fits a 64-bit integer.
MAX_SQUARE = 4e18
_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def rotations(dims: int) -> list[np.ndarray]:
    """A random rotation for each code, the same on every executor."""
    drawn = (np.linalg.qr(m) for m in np.random.default_rng(11).normal(size=(CODES, dims, dims)))
    return [q * np.sign(np.diag(r)) for q, r in drawn]


def as_words(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)]).view(np.uint64)


def encode(vectors: np.ndarray, turns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of each vector, and its length along each of them, followed by that of the rest."""
    root, left, codes, lengths = np.sqrt(vectors.shape[1]), vectors, [], []
    for turn in turns:
        turned = left @ turn
        codes.append(as_words(turned > 0))
        lengths.append(np.abs(turned).sum(axis=1) / root)
        left = left - np.where(turned > 0, 1, -1) @ turn.T * (lengths[-1] / root)[:, None]
    return np.hstack(codes), np.stack([*lengths, np.sqrt((left**2).sum(axis=1))], axis=1)


def intervals(anchors: np.ndarray, turns: list[np.ndarray], codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner products of ``anchors`` and coded vectors, a row for each anchor."""
    dims, words = anchors.shape[1], codes.shape[1] // len(turns)
    whole = np.sqrt((anchors**2).sum(axis=1, keepdims=True))
    # What the rest can add, and a little for rounding.
    middle, half = 0, whole * lengths[:, -1] + 1 + 1e-9 * whole * lengths.sum(axis=1)
    for k, turn in enumerate(turns):
        own, turned = codes[:, k * words : (k + 1) * words], anchors @ turn
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-12)
        level = np.rint((turned - low) / step).astype(np.uint8)
        lost = np.abs(low + step * level - turned).sum(axis=1, keepdims=True)
        common = np.zeros((len(anchors), len(own)))
        for bit in range(PLANES):
            plane = as_words(level >> bit & 1)
            for w in range(words):
                common += np.bitwise_count(plane[:, w, None] & own[:, w]) * float(2**bit)
        ones = np.bitwise_count(own).sum(axis=1, dtype=np.float64)
        # The anchor's coordinates count plus where the code has a one, and minus elsewhere.
        along = low * (2 * ones - dims) + step * (2 * common - level.sum(axis=1, dtype=np.float64)[:, None])
        middle, half = middle + along * lengths[:, k] / np.sqrt(dims), half + lost * lengths[:, k] / np.sqrt(dims)
    return middle - half, middle + half


def best(ids: np.ndarray, vectors: np.ndarray, anchor: np.ndarray, lower: np.ndarray, upper: np.ndarray, windows: list[tuple[float, float]], count: int) -> list[list[tuple[int, int]]]:
    """For each window of scores, the ``count`` best ``id, score`` within it, ties by id.

    Vectors are scored from the highest upper bound down, and only while that bound can still change
    the result.
    """
    order, out = np.argsort(-upper), []
    scores, scored = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    for low, high in windows:
        places = order[(upper[order] >= low) & (lower[order] <= high)]
        found: list[tuple[int, int]] = []
        at, size = 0, 32
        while at < len(places) and (len(found) < count or upper[places[at]] >= -found[-1][0]):
            part = places[at : at + size]
            new = part[~scored[part]]
            scores[new], scored[new] = vectors[new].astype(np.int64) @ anchor, True
            inside = part[(scores[part] >= low) & (scores[part] <= high)]
            found = sorted([*found, *zip((-scores[inside]).tolist(), ids[inside].tolist())])[:count]
            at, size = at + size, size * 2
        out.append([(i, -s) for s, i in found])
    return out


def _items(rows: DataFrame, anchors: Column, vec_id: str, vector: str, label: str, scale: int) -> tuple[DataFrame, int]:
    """``id, label, anchor, vector, codes, lengths`` of every row that takes part, and the dimensions."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    taken = F.col(vec_id).isNotNull() & F.col(label).isNotNull()
    taken &= F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.filter(taken).select(F.col(vec_id).cast("long").alias("id"), F.struct(F.col(label).cast("string").alias("label"), whole.alias("vector"), anchors.alias("anchor")).alias("item"))
    square = F.aggregate("item.vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    checked = F.when(square < MAX_SQUARE, F.col("item")).otherwise(F.raise_error(F.lit("a vector is too long for whole-number scores")))
    found = saved(found.select("id", checked.alias("item")).groupBy("id").agg(F.min("item").alias("item")).select("id", "item.*"), "vectors")
    dims = max(1, found.agg(F.max(F.size("vector"))).first()[0] or 0)

    def run(batches):
        turns = rotations(dims)
        for batch in batches:
            lists = batch.column("vector")
            sizes, flat = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy()
            vectors = np.zeros((len(lists), dims))
            vectors[np.arange(dims) < sizes[:, None]] = flat
            codes, lengths = encode(vectors, turns)
            packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (vectors.astype(np.int32), codes, lengths)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "label", "anchor")), *packed], names=names)

    names = ["id", "label", "anchor", "vector", "codes", "lengths"]
    coded = found.select("id", "label", "anchor", "vector").mapInArrow(run, "id long, label string, anchor boolean, vector binary, codes binary, lengths binary")
    return saved(coded, "vector-codes"), dims


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _search(anchors: DataFrame, items: DataFrame, dims: int, count: int, same: bool) -> DataFrame:
    """Best matches of every anchor among the rows of its own label or, if not ``same``, of all others.

    An anchor has ``goals``, a list of ``id, score, low, high``; each asks for ``count`` rows with a
    score from ``low`` to ``high``. Every anchor meets every row in one pair of blocks.
    """
    size = max(1, min(BLOCK_ROWS, BLOCK_BYTES // (4 * dims)))
    n_anchors, n_rows = (max(1, -(-df.count() // most)) for df, most in ((anchors, BLOCK_ANCHORS), (items, size)))
    block = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("id", "label", "vector", "goals", block(n_anchors, 1).alias("a"), every(n_rows).alias("r"))
    right = items.select("id", "label", "vector", "codes", "lengths", every(n_anchors).alias("a"), block(n_rows, 2).alias("r"))

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            turns, asked, goals = rotations(dims), _matrix(anchors["vector"], np.int32).astype(np.int64), anchors["goals"].to_pylist()
            vectors, codes, lengths = (_matrix(rows[c], kind) for c, kind in (("vector", np.int32), ("codes", np.uint64), ("lengths", np.float64)))
            ids = rows["id"].to_numpy()
            own, numbers = anchors["id"].to_pylist(), {}
            labels, wanted = (np.array([numbers.setdefault(x, len(numbers)) for x in t["label"].to_pylist()]) for t in (rows, anchors))
            for label in np.unique(wanted):
                asking, open_ = np.flatnonzero(wanted == label), np.flatnonzero((labels == label) == same)
                lower, upper = intervals(asked[asking].astype(float), turns, codes[open_], lengths[open_])
                for i, low, high in zip(asking, lower, upper):
                    keep = ids[open_] != own[i]
                    found = best(ids[open_][keep], vectors[open_][keep], asked[i], low[keep], high[keep], [(g["low"], g["high"]) for g in goals[i]], count)
                    out += [(own[i], g["id"], g["score"], *match) for g, matches in zip(goals[i], found) for match in matches]
        columns = list(zip(*out)) or [[]] * 5
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score", "other_id", "score"])

    found = left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(compare, _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, anchors: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = SCALE,
    positives: int = POSITIVES, negatives: int = NEGATIVES, share: tuple[int, int] = SHARE,
) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives that are hard but not too close.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of the whole
    numbers. The rows that satisfy ``anchors`` take their ``positives`` best rows of the same label.
    Negatives have another label and score between the two percentages ``share`` of the positive's
    score. Higher scores come first, ties by smaller id. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; pairs without such a row are left out.

    Rows with a NULL id, label or vector, or a component that is NULL or not finite, take no part.
    Missing components of a shorter vector count as 0. Rows that share an id are one: the one with the
    smallest label, then vector. Other columns are not read.
    """
    items, dims = _items(rows, anchors, vec_id, vector, label, scale)
    asking = items.filter("anchor").select("id", "label", "vector")
    goal = "array<struct<id: bigint, score: bigint, low: double, high: double>>"
    any_score = F.array(F.struct(F.lit(None), F.lit(None), F.lit(float("-inf")), F.lit(float("inf")))).cast(goal)
    near = saved(_search(asking.withColumn("goals", any_score), items, dims, positives, same=True), "positives")
    bounds = [F.col("score") * percent / 100 for percent in share]
    goals = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("other_id"), "score", *bounds)).cast(goal).alias("goals"))
    found = _search(saved(asking.join(goals, "id"), "anchors"), items, dims, negatives, same=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
