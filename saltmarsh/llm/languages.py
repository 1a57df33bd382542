"""Label the languages of mixed texts, word by word.

The script of a word (a range of code points) leaves only the languages that are written in it.
Each word then gets a score for each of these from the letter triples learned for it, and the
Viterbi algorithm finds the labels of all words with the highest total, less a penalty for each
change of language. So a foreign name stays in its sentence, and a foreign paragraph stands out.
"""

from __future__ import annotations

import dataclasses
import functools
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltmarsh.llm.common import bounded_sample, map_texts

# First code points of script ranges; letters from one start to the next count as one script.
SCRIPTS = {
    "latin": 0x0, "greek": 0x370, "cyrillic": 0x400, "armenian": 0x530, "hebrew": 0x590, "arabic": 0x600, "indic": 0x900, "thai": 0xE00,
    "tibetan": 0xF00, "georgian": 0x10A0, "hangul jamo": 0x1100, "ethiopic": 0x1200, "other": 0x13A0, "latin additions": 0x1E00,
    "greek additions": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "han": 0x3400, "yi": 0xA000, "hangul": 0xAC00, "compatibility": 0xD7B0, "further planes": 0x10000,
}
SAMPLE_ROWS = 20_000
TRIPLE_BITS = 15
# A language counts as written in a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
SWITCH_PENALTY = 12.0
SPANS = "array<struct<start: int, end: int, language: string>>"


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case form if it is a letter, else 0; and its script."""
    lower = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if unicodedata.category(c)[0] == "L":
            small = c.lower()
            lower[i] = ord(small) if len(small) == 1 else i
    return lower, np.searchsorted(list(SCRIPTS.values()), np.arange(0x110000), side="right").astype(np.uint8) - np.uint8(1)


def words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and script of each run of letters, and its letter triples with their words."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    lower, script = _letters()
    c = np.concatenate([np.zeros(2, np.uint32), lower[codes], np.zeros(1, np.uint32)])
    letter = c > 0
    starts, ends = np.flatnonzero(letter[1:] & ~letter[:-1]) - 1, np.flatnonzero(~letter[1:] & letter[:-1]) - 1
    # A triple ends at each letter and at the end of the word; nothing before the word counts.
    at = np.flatnonzero(letter[2:] | letter[1:-1])
    first = np.where(letter[at + 1], c[at], 0).astype(np.uint64)
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + c[at + 1]) * np.uint64(0xC2B2AE3D27D4EB4F) + c[at + 2]
    triples = (mixed * np.uint64(0x165667B19E3779F9)) >> np.uint64(64 - TRIPLE_BITS)
    return starts, ends, script[codes[starts]], triples.astype(np.int64), np.searchsorted(starts, at, side="right") - 1


def best_labels(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """Viterbi labels for many sequences at once, each a ``words x languages`` array of scores."""
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    sizes = np.array([len(scores[i]) for i in order])
    if not len(sizes) or not sizes[0]:
        return [np.empty(0, np.int64) for _ in scores]
    flat = np.concatenate([scores[i] for i in order])
    begin = np.cumsum(sizes) - sizes
    open_at = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # sequences longer than t
    came = np.empty(flat.shape, np.uint16)
    own = np.arange(flat.shape[1], dtype=np.uint16)
    total = np.zeros((len(sizes), flat.shape[1]))
    for t, n in enumerate(open_at):
        now, at = total[:n], begin[:n] + t
        top = now.argmax(axis=1)
        switch = now[np.arange(n), top][:, None] - penalty
        stay = now >= switch
        came[at] = np.where(stay, own, top[:, None])
        total[:n] = np.where(stay, now, switch) + flat[at]
    label, out = total.argmax(axis=1), np.empty(len(flat), np.int64)
    for t in range(sizes[0] - 1, -1, -1):
        n = open_at[t]
        at = begin[:n] + t
        out[at] = label[:n]
        label[:n] = came[at, label[:n]]
    parts = np.split(out, begin[1:])
    found = [np.empty(0, np.int64)] * len(scores)
    for place, part in zip(order, parts):
        found[place] = part
    return found


@dataclasses.dataclass
class LanguageModel:
    """``triples``: log probability of each letter triple by language; ``scripts``: which ones it uses."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def word_scores(self, script: np.ndarray, triples: np.ndarray, word: np.ndarray) -> np.ndarray:
        if not len(script):
            return np.empty((0, len(self.languages)))
        scores = np.add.reduceat(self.triples[triples], np.flatnonzero(np.diff(word, prepend=-1)), axis=0)
        usable = self.scripts[script]
        # A script that no known language uses says nothing about the language.
        return np.where(usable, scores, np.where(usable.any(axis=1, keepdims=True), -1e6, 0.0))


def learn_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from at most ``sample_rows`` rows with a text and a language, chosen by the hash of their id."""
    rows = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull() & F.col(doc_id).isNotNull())
    rows = rows.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    chosen = F.broadcast(bounded_sample(rows.select("id"), "id", sample_rows).distinct())

    def make():
        def work(texts: list) -> dict[str, pa.Array]:
            out = []
            for text in texts:
                starts, ends, script, triples, _ = words(text)
                seen = np.concatenate([triples, np.repeat(2**TRIPLE_BITS + script.astype(np.int64), ends - starts)])
                values, counts = np.unique(seen, return_counts=True)
                out.append([{"bin": b, "n": n} for b, n in zip(values.tolist(), counts.tolist())])
            return {"seen": pa.array(out, pa.list_(pa.struct([("bin", pa.int32()), ("n", pa.int64())])))}

        return work

    seen = map_texts(rows.join(chosen, "id").select("lang", "text"), make, "seen array<struct<bin: int, n: long>>")
    counts = seen.select("lang", F.inline("seen")).groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((2**TRIPLE_BITS + len(SCRIPTS), len(languages)))
    table[counts["bin"].to_numpy(np.int64), np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else []] = counts["n"]
    triples, scripts = table[: 2**TRIPLE_BITS], table[2**TRIPLE_BITS :]
    chance = (triples + 0.1) / (triples.sum(axis=0) + 0.1 * 2**TRIPLE_BITS)
    return LanguageModel(languages, np.log(chance), scripts > SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Replace the text of every row by ``language, share, spans``.

    ``spans`` covers all words in code points, one span for each change of language. ``language``
    has the most letters, the first in the alphabet if several have, and ``share`` is its share of
    them. A NULL text, or one without letters, is ``und`` with a share of 0 and no spans; so is
    every text if no language was learned. Existing columns of these names are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shipped.value

        def work(texts: list) -> dict[str, pa.Array]:
            found = [words(t) for t in texts]
            known = bool(model.languages)
            labels = best_labels([model.word_scores(*f[2:]) for f in found], penalty) if known else [[]] * len(found)
            language, share, spans = [], [], []
            for (starts, ends, *_), label in zip(found, labels):
                if not len(label):
                    language.append("und"), share.append(0.0), spans.append([])
                    continue
                letters = np.bincount(label, ends - starts, len(model.languages))
                language.append(model.languages[letters.argmax()]), share.append(letters.max() / letters.sum())
                change = np.flatnonzero(np.diff(label, prepend=-1))
                last = np.append(change[1:], len(label)) - 1
                spans.append([{"start": starts[a], "end": ends[b], "language": model.languages[label[a]]} for a, b in zip(change, last)])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("language", pa.string())]))
            return {"language": pa.array(language, pa.string()), "share": pa.array(share, pa.float64()), "spans": pa.array(spans, kind)}

        return work

    return map_texts(docs.drop("language", "share", "spans"), make, f"language string, share double, spans {SPANS}", text)
