"""Near duplicates by MinHash bands, with sequential Bayesian pruning and exact confirmation.

A document is the set of its distinct five-word shingles; two documents are linked when the
Jaccard similarity of their sets is at least 0.75. Equal sets are merged first. Then:

1. Bands of MinHash values place similar sets in common buckets. Each bucket names one member
   as its centre, a different one in each bucket, and only links to centres are tried.
2. For every tried pair, batches of further MinHash values are compared. A pair is dropped once
   the posterior probability that it reaches the threshold falls under ``MISS``.
3. Survivors are confirmed on the full shingle sets, the most promising pair of each document
   first. Pairs whose documents are connected by then need no test.
4. In buckets whose members are still in different components, those outside the largest one are
   compared with all members, many at a time.

So most members of a bucket of near copies cost a few tests, not one for each other member, and no
bucket is cut. A similarity of exactly 0.75 shares no bucket with probability 0.0002, and less above it.
"""

from __future__ import annotations

import functools
import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltmarsh.llm.common import map_texts, saved
from saltmarsh.llm.components import connected_components, stars
from saltmarsh.runtime import bounded_broadcast, session_conf

SHINGLE_WORDS = 5
THRESHOLD = (75, 100)
BANDS, BAND_ROWS = 32, 5
CHECK_VALUES, CHECK_BATCH = 64, 16
MISS = 1e-5
# Texts, and characters, that one row of a group holds at once.
GROUP_TEXTS, GROUP_CHARS = 128, 8_000_000
# Odd multipliers that make a shingle's hash depend on the order of its words.
_PLACE = np.random.default_rng(5).integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES = BANDS * BAND_ROWS + CHECK_VALUES
_SCALE, _SHIFT = (np.random.default_rng(7).integers(0, 2**31, (2, _VALUES, 1)) * 2 + 1).astype(np.uint32)


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text; one for the whole of a shorter text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return pd.util.hash_array(np.array([b" ".join(words)], dtype=object), categorize=False)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    last = len(words) - SHINGLE_WORDS + 1
    mixed = sum(hashes[i : i + last] * _PLACE[i] for i in range(SHINGLE_WORDS))
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set, over its whole length in blocks that fit the processor's cache."""
    low = np.full(_VALUES, 2**32 - 1, np.uint32)
    x = ((shingles * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(x), 512):
        np.minimum(low, (x[i : i + 512] * _SCALE + _SHIFT).min(axis=1), out=low)
    return low


def _features():
    def work(texts: list) -> dict[str, pa.Array]:
        sizes, digests, bands, checks = [], [], [], []
        for text in texts:
            shingles = shingle_hashes(text)
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None), bands.append(None), checks.append(None)
                continue
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            values = minhash(shingles)
            rows = values[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
            bands.append([int.from_bytes(hashlib.blake2b(bytes([i]) + row.tobytes(), digest_size=8).digest(), "big", signed=True) for i, row in enumerate(rows)])
            checks.append((values[BANDS * BAND_ROWS :] >> np.uint32(16)).astype(np.uint16).tobytes())
        return {
            "n_shingles": pa.array(sizes, pa.int64()),
            "set_digest": pa.array(digests, pa.binary()),
            "bands": pa.array(bands, pa.list_(pa.int64())),
            "checks": pa.array(checks, pa.binary()),
        }

    return work


@functools.cache
def fewest_matches(compared: int, threshold: float, miss: float) -> int:
    """Fewest equal values among ``compared`` that keep a pair.

    With a uniform prior, the posterior probability that the similarity is at least ``threshold``
    after ``m`` matches is P(Binomial(compared + 1, threshold) <= m).
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def _promising(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that survive the comparison of MinHash batches, with their ``matches``."""
    threshold = THRESHOLD[0] / THRESHOLD[1]

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, CHECK_VALUES) for c in ("checks_a", "checks_b"))
            same, alive = left == right, np.arange(batch.num_rows)
            for n in range(CHECK_BATCH, CHECK_VALUES + 1, CHECK_BATCH):
                alive = alive[same[alive, :n].sum(axis=1) >= fewest_matches(n, threshold, MISS)]
            matches = pa.array(same[alive].sum(axis=1).astype(np.int64))
            ids = [batch.column(c).take(pa.array(alive)) for c in ("a", "b")]
            yield pa.RecordBatch.from_arrays([*ids, matches], names=["a", "b", "matches"])

    sides = [nodes.select(F.col("node").alias(s), F.col("checks").alias(f"checks_{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(run, "a long, b long, matches long")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose full shingle sets reach the threshold."""
    share, whole = THRESHOLD

    def run(batches):
        last, shingles = None, None
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                if b != last:
                    last, shingles = b, shingle_hashes(b)
                other = shingle_hashes(a)
                both = len(np.intersect1d(shingles, other, assume_unique=True))
                keep.append(whole * both >= share * (len(shingles) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]
    # Spread the pairs before the joins, which may ship the texts to where the pairs are.
    pairs = pairs.select("a", "b").repartition("a", "b")
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(run, "a long, b long")


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs whose nodes aren't in one component yet."""
    a = labels.select(F.col("node").alias("a"), F.col("component").alias("component_a"))
    b = labels.select(F.col("node").alias("b"), F.col("component").alias("component_b"))
    joined = pairs.join(a, "a", "left").join(b, "b", "left")
    return joined.filter(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select(*pairs.columns)


def _bucket_links(crowded: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links between members of one bucket that are in different components so far.

    A bucket that is one component needs no test. In the others, the members outside the largest
    component are compared with all members, over the full shingle sets. Members of all buckets
    with the same largest component are compared once, in groups of about ``GROUP_TEXTS`` texts or
    ``GROUP_CHARS`` characters, whichever is less.
    """
    placed = crowded.join(labels, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    placed = saved(placed, "placed")
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    main = parts.groupBy("bucket").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
    mixed = placed.join(main.filter("parts > 1"), "bucket").select("main", "node", (F.col("component") == F.col("main")).alias("inside")).distinct()
    sizes = texts.select("node", F.length("text").alias("chars"))
    share = F.count("*") / GROUP_TEXTS + F.sum("chars") / GROUP_CHARS
    groups = mixed.join(sizes, "node").groupBy("main").agg(F.ceil(share).alias("groups"))
    listed = mixed.join(groups, "main").join(texts, "node").groupBy("main", "inside", F.pmod(F.xxhash64("node"), "groups").alias("group"))
    listed = saved(listed.agg(F.collect_list(F.struct("node", "text")).alias("members")), "bucket-groups")
    outside = listed.filter("NOT inside").select("main", F.col("group").alias("own_group"), F.col("members").alias("own"))
    compared = outside.join(listed, "main").filter("inside OR own_group <= group")
    compared = compared.repartition("main", "own_group", "inside", "group").select("own", "members")

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                own, members = (batch.column(c)[i].as_py() for c in ("own", "members"))
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in _linked(own, members)], names=["a", "b"])

    return compared.mapInArrow(run, "a long, b long")


def _linked(own: list[dict], members: list[dict]) -> tuple[list[int], list[int]]:
    """Nodes of ``own`` and ``members`` whose shingle sets reach the threshold."""
    sets = [shingle_hashes(m["text"]) for m in members]
    sizes = np.array([len(s) for s in sets])
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    left, right = [], []
    for node in own:
        shingles = shingle_hashes(node["text"])
        place = np.minimum(np.searchsorted(shingles, every), len(shingles) - 1)
        both = np.bincount(owner[shingles[place] == every], minlength=len(sets))
        near = np.flatnonzero(THRESHOLD[1] * both >= THRESHOLD[0] * (len(shingles) + sizes - both))
        left += [node["node"]] * len(near)
        right += [members[i]["node"] for i in near]
    return left, right


def _saved_links(links: DataFrame) -> DataFrame:
    """Write confirmed links. Their inputs are small but take long, so tasks aren't merged by size."""
    with session_conf(links.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return saved(links, "links")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the documents that are linked by near-equal texts, directly or through others.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row. ``component_id``
    is the smallest id that links reach, ``kept`` marks its rows. ``doc_id`` must be an integer.
    A text without words (or NULL) is linked with nothing. Rows that share an id are one document
    with several texts. A row with a NULL id can't be named: it is linked with nothing,
    has a NULL component and is kept. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text"))
    features = saved(
        map_texts(rows, _features, "n_shingles long, set_digest binary, bands array<long>, checks binary"), "shingle-sets"
    )
    usable = features.filter("node IS NOT NULL AND set_digest IS NOT NULL")
    owners = saved(usable.groupBy("set_digest").agg(F.min("node").alias("owner"), F.count("*").alias("copies")), "set-owners")
    copies = usable.select("set_digest", "node").join(owners.filter("copies > 1"), "set_digest").filter("node != owner")
    copies = copies.select(F.col("owner").alias("a"), F.col("node").alias("b"))

    first = F.struct(F.col("node"), F.col("set_digest"))
    own = owners.select(F.struct(F.col("owner").alias("node"), "set_digest").alias("first"))
    nodes = usable.join(own, first == F.col("first"), "left_semi").select("node", "bands", "checks")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    # The smallest id after a bucket's own bit flips: any member may be it, and its id comes back.
    centres = members.groupBy("bucket").agg(
        F.min(F.col("node").bitwiseXOR(F.col("bucket"))).alias("low"), F.count("*").alias("size")
    )
    crowded = saved(
        members.join(centres.filter("size > 1"), "bucket").select("bucket", "node", F.col("low").bitwiseXOR(F.col("bucket")).alias("centre")),
        "buckets",
    )
    tried = crowded.filter("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    nodes = saved(nodes.select("node", "checks").join(crowded.select("node").distinct(), "node", "left_semi"), "bucket-nodes")
    open_pairs = saved(_promising(tried, nodes), "promising")

    involved = crowded.select("node").distinct()
    texts = saved(rows.filter("node IS NOT NULL").join(involved, "node", "left_semi"), "bucket-texts")
    ends = open_pairs.select(F.col("b").alias("end"), "a", "b", "matches").unionByName(open_pairs.select(F.col("a").alias("end"), "a", "b", "matches"))
    best = ends.groupBy("end").agg(F.max(F.struct("matches", "a", "b")).alias("pair")).select("pair.a", "pair.b").distinct()
    links = _saved_links(_confirmed(best, texts))
    labels = connected_components(links)
    more = _saved_links(_confirmed(_apart(open_pairs.join(best, ["a", "b"], "left_anti"), labels), texts))
    labels = connected_components(stars(labels).unionByName(more))
    more = _saved_links(_bucket_links(crowded, labels, texts))

    labels = connected_components(stars(labels).unionByName(more).unionByName(copies))
    found = features.select("node", "n_shingles").join(labels, "node", "left")
    component = F.coalesce("component", "node")
    return found.select(
        F.col("node").alias("doc_id"), "n_shingles", component.alias("component_id"), F.col("node").eqNullSafe(component).alias("kept")
    )


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that ``near_copies`` links to one with a smaller id."""
    dropped = saved(near_copies(docs, doc_id, text).filter("NOT kept").select(F.col("doc_id").alias("dropped")).distinct(), "near-dropped")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("id"))
    return rows.join(bounded_broadcast(dropped), F.col("id") == F.col("dropped"), "left_anti").select("row.*")
