import random

import numpy as np
import pytest

from saltmarsh.llm.components import connected_components
from saltmarsh.llm.near_copies import fewest_matches, near_copies, shingle_hashes, without_near_copies

SCHEMA = "doc_id long, text string, node string, component int"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Smallest id reachable over all pairs with a Jaccard similarity of 0.75 or more."""
    sets = [(i, shingles(t)) for i, t, *_ in rows if i is not None]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, x) in enumerate(sets):
        for j, y in sets[:n]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def made_up_corpus(seed, bases=25, copies=12):
    """Invented word salad: each base text comes back with some of its words replaced."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(bases):
        base = draw.choices(words, k=draw.choice([3, 9, 40, 120, 300]))
        for _ in range(copies):
            edited = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 25))):
                edited[draw.randrange(len(base))] = draw.choice(words)
            texts.append(" ".join(edited))
    draw.shuffle(texts)
    return [(i * 3, t, "n", i) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_brute_force(spark, seed):
    rows = made_up_corpus(seed)
    got = {r.doc_id: r.component_id for r in near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = brute_force(rows)
    assert len(set(expected.values())) < len(expected) / 2
    assert got == expected


def test_odd_rows(spark):
    long = " ".join(str(i) for i in range(30_000))
    rows = [(1, None, "", 1), (2, " \n", "", 1), (3, "One two", "", 1), (4, "one  TWO", "", 1), (None, "one two", "", 1),
            (5, long, "", 1), (6, long + " end", "", 1), (7, "É a b c d e", "", 1), (8, "é a b c d e", "", 1), (6, long, None, None)]
    got = sorted(near_copies(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert {r.doc_id: (r.component_id, r.kept) for r in got} == {
        1: (1, True), 2: (2, True), 3: (3, True), 4: (3, False), None: (None, True), 5: (5, True), 6: (5, False), 7: (7, True), 8: (8, True)
    }
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id != 6} == {1: 0, 2: 0, 3: 1, 4: 1, None: 1, 5: 29_996, 7: 2, 8: 2}
    left = without_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "node", "component"]
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 3, 5, 7, 8]


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shingle_hashes_count_distinct_shingles():
    for text in ("a b c d e f a b c d e", "x", "a b c d", "a b c d e", ""):
        assert len(shingle_hashes(text)) == len(shingles(text))


def test_pruning_keeps_pairs_at_the_threshold():
    draw = np.random.default_rng(3)
    matches = draw.binomial(64, 0.75, 100_000)
    assert (matches < fewest_matches(64, 0.75, 1e-5)).mean() < 1e-4
    assert fewest_matches(64, 0.75, 1e-5) > 24


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 400)] + [(7, 7), (500, 450)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 400)} | {500: 450, 450: 450}
