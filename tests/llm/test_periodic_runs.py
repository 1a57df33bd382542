import random

import numpy as np

from saltmarsh.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, least):
    """All runs by comparing the text with itself, moved by every distance."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i + period - start
                own = words[start : start + length]
                smaller = any(own[p:] == own[:-p] for p in range(1, period))
                if length >= max(least, 2 * period) and not smaller:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found)


def numbered(words):
    numbers = {}
    return np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int64)


def test_brute_force():
    draw = random.Random(5)
    for _ in range(1500):
        words = draw.choices("abcdefgh"[: draw.choice((1, 2, 3, 8))], k=draw.randint(0, 30))
        # Repeat a passage, so that longer periods occur and runs lie in one another.
        words += words[-draw.randint(1, 9) :] * draw.randint(0, 4) + draw.choices("ab", k=3)
        for least in (2, 5, 12):
            assert list(map(tuple, find_runs(numbered(words), least).tolist())) == plain_runs(words, least)


def test_large_classes_of_positions():
    words = ["x"] * 3000 + ["y"] + ["x", "z", "z"] * 700
    expected = [(0, 3000, 1), (3001, 2100, 3)]
    assert list(map(tuple, find_runs(numbered(words)).tolist())) == expected


def test_texts(spark):
    # Made-up rows: NULL, no words, a no-break space inside words, a repeated row, clashing columns.
    rows = [(1, None), (2, " \n"), (3, "go " * 12 + "home"), (3, "go " * 12 + "home"), (None, "a b c\t" * 6 + "\n d"), (5, "say it " * 5)]
    docs = spark.createDataFrame([(i, t, "r", 7) for i, t in rows], "doc_id long, text string, runs string, `x.y` int")
    found = periodic_runs(docs)
    assert found.columns == ["doc_id", "x.y", "runs", "collapsed"]
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    home = (3, [(0, 12, 1)], "go home")
    expected = [(1, [], ""), (2, [], ""), home, home, (None, [(0, 12, 2)], "a b c d"), (5, [], "say it say it say it say it say it")]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
