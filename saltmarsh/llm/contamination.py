"""Find benchmark items inside documents, with a budget of character edits.

An item with a budget of ``k`` edits is cut into ``k + 1`` pieces. However the edits fall, one
piece is untouched, so every occurrence holds an exact piece. One automaton finds all pieces in
a document in a single pass; around each hit, Myers' bit-parallel algorithm gives the smallest
edit distance between the item and any stretch of the text.

Both sides are compared in lower case with each run of white space as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltmarsh.llm.common import map_texts

ERROR_RATE = 0.05
# Most item characters that go to the tasks at once; a longer benchmark is matched in several passes.
BLOCK_CHARS = 8_000_000


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` consecutive pieces of nearly equal length, with their places in the item."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def nearest(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between ``item`` and a stretch of ``text``, and where that stretch ends."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, high = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        more, less = down | ~(diagonal | up) & full, up & diagonal
        score += bool(more & high) - bool(less & high)
        more, less = more << 1 & full, less << 1 & full
        vertical = equal | down
        up, down = less | ~(vertical | more) & full, more & vertical
        if score < best[0]:
            best = (score, end)
    return best


class Matcher:
    """All items of one block, ready to be looked up in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, text, int(error_rate * len(text))) for i, text in items if text]
        found: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            for start, piece in pieces(text, budget):
                found.setdefault(piece, []).append((n, start + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def __call__(self, text: str | None) -> list[dict]:
        """The items in ``text``, each with its smallest distance and the end of that occurrence."""
        text = plain(text)
        starts: dict[int, set[int]] = {}
        for last, places in self.automaton.iter(text) if self.items else ():
            for n, end in places:
                starts.setdefault(n, set()).add(last + 1 - end)
        out = []
        for n, at in starts.items():
            item_id, item, budget = self.items[n]
            best = None
            for a, b in _windows(sorted(at), len(item), budget):
                distance, end = nearest(item, text[max(0, a) : b])
                if distance <= budget and (best is None or distance < best["distance"]):
                    best = {"item_id": item_id, "distance": distance, "end": max(0, a) + end}
                    if not distance:
                        break
            if best:
                out.append(best)
        return out


def _windows(starts: list[int], length: int, budget: int) -> Iterator[tuple[int, int]]:
    """Stretches of text that hold every occurrence beginning within ``budget`` of a start."""
    first = last = starts[0]
    for start in starts[1:]:
        if start - last > 2 * budget:
            yield first - budget, last + length + budget
            first = start
        last = start
    yield first - budget, last + length + budget


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most ``block_chars`` characters, or one item if it is longer."""
    block, size = [], 0
    for row in items.toLocalIterator():
        text = plain(row.text)
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, text))
        size += len(text)
    yield block


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Every document and benchmark item that occurs in it within the error budget.

    Returns ``doc_id, item_id, distance, end``: the smallest edit distance, at most ``error_rate``
    times the item's length, and the end of that occurrence in the compared form of the text.
    A text or item that is NULL or blank matches nothing. Repeated rows of ``docs`` give repeated
    results; repeated items (same id and text) count once. Other columns are not read. The items
    are a query set: blocks of bounded size are shipped to the tasks, one pass over ``docs`` each.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).distinct()
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int64()), ("end", pa.int64())]))
    out = None
    for block in _blocks(items, block_chars):
        shipped = docs.sparkSession.sparkContext.broadcast(block)

        def make(shipped=shipped):
            matcher = Matcher(shipped.value, error_rate)
            return lambda texts: {"found": pa.array([matcher(t) for t in texts], kind)}

        hits = map_texts(rows, make, "found array<struct<item_id: long, distance: long, end: long>>")
        hits = hits.select("doc_id", F.inline("found"))
        out = hits if out is None else out.unionByName(hits)
    return out


def without_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a NULL id are judged alike."""
    found = contaminated(docs, benchmark, doc_id, text).select(F.col("doc_id").alias("found")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"))
    return rows.join(found, F.col("id").eqNullSafe(F.col("found")), "left_anti").select("row.*")
