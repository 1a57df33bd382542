"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of words in which words ``period`` apart are equal, at least twice the period
long, that can't be extended. Suffixes of the text are united in classes by the number of words they
share, most first. Two positions that become neighbours in a class at a distance no greater than that
number begin a run with that distance as its smallest period: a smaller one would have placed a
position between them before. All runs are found this way, the nested ones too.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from saltmarsh.llm.common import map_texts

MIN_WORDS = 12
RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Positions:
    """An ordered set of positions, in short sorted lists so that a large set takes new ones fast."""

    BITS = 9

    def __init__(self, first: int):
        self.size, self.blocks, self.lists = 1, [first >> self.BITS], {first >> self.BITS: [first]}

    def __iter__(self):
        return (p for block in self.blocks for p in self.lists[block])

    def add(self, position: int) -> None:
        block = position >> self.BITS
        if block not in self.lists:
            insort(self.blocks, block)
            self.lists[block] = []
        insort(self.lists[block], position)
        self.size += 1

    def around(self, position: int) -> tuple[int, int]:
        """The neighbours of a position that isn't in the set; -1 before the first, a huge one after the last."""
        block = position >> self.BITS
        own = self.lists.get(block, [])
        at, place = bisect_left(own, position), bisect_left(self.blocks, block)
        after = place + (block in self.lists)
        left = own[at - 1] if at else self.lists[self.blocks[place - 1]][-1] if place else -1
        right = own[at] if at < len(own) else self.lists[self.blocks[after]][0] if after < len(self.blocks) else 1 << 62
        return left, right


def shared_prefixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes that are neighbours in sorted order and share ``least`` words or more.

    Returns the starts of both and the number of words shared. ``words`` are numbers above 0.
    """
    n, step, levels = len(words), 1, [np.append(words, 0).astype(np.int32)]
    while levels[-1].max(initial=0) < n:
        last = levels[-1].astype(np.int64)
        after = np.zeros(n, np.int64)
        after[: max(0, n - step)] = last[step:n]
        _, ranks = np.unique(last[:n] * (n + 1) + after, return_inverse=True)
        levels.append(np.append(ranks + 1, 0).astype(np.int32))
        step *= 2
    order = np.argsort(levels[-1][:n])
    left, right = order[:-1], order[1:]
    # The level of the greatest power of two that ``least`` reaches leaves few pairs to measure.
    near = min(least.bit_length() - 1, len(levels) - 1)
    close = levels[near][left] == levels[near][right]
    left, right = left[close], right[close]
    shared = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shared += (levels[k][left + shared] == levels[k][right + shared]) * (1 << k)
    enough = shared >= least
    return left[enough], right[enough], shared[enough]


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of ``min_words`` or more, by start and then period."""
    left, right, shared = shared_prefixes(words, max(1, (min_words + 1) // 2))
    classes: dict[int, Positions] = {}
    above: dict[int, int] = {}

    def top(p: int) -> int:
        while (q := above.setdefault(p, p)) != p:
            above[p] = p = above[q]
        return p

    starts: dict[tuple[int, int], int] = {}
    for i in np.argsort(-shared, kind="stable"):
        same = int(shared[i])
        a, b = top(int(left[i])), top(int(right[i]))
        large, small = (classes.pop(x, None) or Positions(x) for x in (a, b))
        if large.size < small.size:
            large, small, a, b = small, large, b, a
        above[b], classes[a] = a, large
        own, close = [-1, *small, 1 << 62], []
        for before, p, after in zip(own, own[1:], own[2:]):
            low, high = large.around(p)
            # Another member of the smaller class may stand between.
            close += [(low, p)] * (low > before) + [(p, high)] * (high < after)
        for p in own[1:-1]:
            large.add(p)
        for low, high in close:
            if high - low <= same:
                run = high - low, high + same
                starts[run] = min(low, starts.get(run, low))
    found = sorted((start, end - start, period) for (period, end), start in starts.items() if end - start >= max(min_words, 2 * period))
    return np.array(found, np.int64).reshape(-1, 3)


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that a run contains after its first period."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def periodic_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Replace the text of every row by its ``runs`` and by ``collapsed``, the text without their repeats.

    Words are what ASCII white space separates, numbered from 0. ``runs`` lists ``start, length,
    period`` by start and then period. ``collapsed`` joins the words left by one space; each run
    leaves its first period, unless another run covers it. NULL counts as a text without words. Rows
    stay as they are, repeated ones too, and the other columns pass; columns already named ``runs`` or
    ``collapsed`` are replaced.
    """

    def make():
        def work(texts: list) -> dict[str, pa.Array]:
            runs, left = [], []
            for text in texts:
                words = (text or "").encode("utf-8").split()
                numbers: dict[bytes, int] = {}
                found = find_runs(np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int64), min_words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
                left.append(b" ".join(collapsed(words, found)).decode("utf-8"))
            return {"runs": pa.array(runs, pa.list_(_RUN)), "collapsed": pa.array(left, pa.string())}

        return work

    return map_texts(docs.drop(*{"runs", "collapsed"} - {text}), make, RUNS, text)
