"""SentencePiece BPE ids of whole texts, and the texts back from the ids.

Merging pairs of pieces one by one has a single result, and a row of pieces is that result exactly
when each two neighbours, merged on their own, stay the two they are. So a text is encoded from left
to right: take the longest piece that fits the one before it, try shorter ones where it doesn't, and
step back where none does. A position that had to be left once is marked and never tried again, so
the work grows with the length of the text, however long its words are.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from saltmarsh.llm.common import map_arrow, map_texts

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Ways to cut a text, finest first: after each run of letters or of other characters, after each word,
# nowhere. Numerals such as a raised two are no letters to a vocabulary.
LETTER, OTHER = r"[^\W\d_²³¹¼½¾]", r"[\W\d_²³¹¼½¾]"
CUTS = (f"{SPACE}*{LETTER}+|{SPACE}*(?:(?!{SPACE}){OTHER})+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")
# Parts up to this length are remembered, up to so many of them a worker.
KNOWN_CHARS, KNOWN_PARTS = 40, 400_000


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, or the 32k vocabulary in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


@functools.lru_cache(maxsize=1)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


class Remembered(dict):
    """Results of ``make`` for short texts; when there are too many, it starts anew."""

    def __init__(self, make: Callable[[str], tuple[int, ...]]):
        self.make = make

    def __missing__(self, part: str) -> tuple[int, ...]:
        made = self.make(part)
        if len(part) <= KNOWN_CHARS:
            if len(self) >= KNOWN_PARTS:
                self.clear()
            self[part] = made
        return made


class PieceEncoder:
    """Encodes by the merges of a BPE model with byte fallback and no user-defined pieces."""

    def __init__(self, model: bytes):
        self.library = library = processor(model)
        every = range(library.get_piece_size())
        self.bytes = [i for i in every if library.is_byte(i)]
        if len(self.bytes) != 256 or any(library.is_unused(i) for i in every):
            raise ValueError("the model must have a piece for every byte and no unused pieces")
        special = {*self.bytes, library.unk_id(), *(i for i in every if library.is_control(i))}
        self.ids = {library.id_to_piece(i): i for i in every if i not in special}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.matches.add_word(piece, len(piece) - 1)
        self.matches.make_automaton()
        # No pair is merged across a place that no piece reaches over, so the parts are encoded one by one.
        self.parts = next(p for p in map(re.compile, CUTS) if all(len(p.findall(piece)) == 1 for piece in self.ids))
        self.fits = functools.lru_cache(maxsize=KNOWN_PARTS)(self._fits)
        self.shorter = functools.lru_cache(maxsize=None)(self._shorter)
        self.known = Remembered(self.part_ids)

    def merged(self, text: str) -> list[str]:
        """Merge the best pair, the leftmost of equal ones, until no pair makes a piece."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _fits(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def _shorter(self, piece: str) -> int:
        """Length of the longest piece that begins ``piece``; a single character always counts."""
        return next((n for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids), min(1, len(piece) - 1))

    def pieces(self, part: str) -> list[str]:
        longest = [1] * len(part)
        longest.append(0)
        for last, before in self.matches.iter(part):
            longest[last - before] = before + 1  # matches that end later come later
        failed = None
        found, left, at, size, fits = [], "", 0, longest[0], self.fits
        while size:
            end = at + size
            piece = part[at:end]
            if not (failed and failed[end >> 3] >> (end & 7) & 1) and (not left or fits(left, piece)):
                found.append(piece)
                at, size, left = end, longest[end], piece
                continue
            size = self.shorter(piece)
            while not size:
                failed = failed or bytearray(len(part) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at, size, left = at - len(piece), self.shorter(piece), found[-1] if found else ""
        return found

    def part_ids(self, part: str) -> tuple[int, ...]:
        ids = []
        for piece in self.pieces(part):
            own = self.ids.get(piece)
            ids += [own] if own is not None else [self.bytes[b] for b in piece.encode("utf-8")]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        parts = self.parts.findall(self.library.normalize(text))
        return list(chain.from_iterable(map(self.known.__getitem__, parts)))


@functools.lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Replace the text of every row by ``ids``, its token ids, without begin or end ids.

    NULL counts as empty and gives no ids. Rows stay as they are, repeated ones too, and the
    other columns pass; a column already named ``ids`` is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        encode = encoder(shipped.value).encode
        return lambda texts: {"ids": pa.array([encode(t or "") for t in texts], pa.list_(pa.int32()))}

    return map_texts(docs.drop("ids") if text != "ids" else docs, make, "ids array<int>", text)


def id_lists(ids: pa.Array) -> Iterator[list[int]]:
    """The ids of each row, an empty list for NULL.

    One row at a time: as Python numbers, the ids of a whole batch would fill the worker. Each row is read
    as an array, as turning its ids into numbers one by one would take about as long as finding them.
    """
    values = (x.values for x in ids)
    return ([] if x is None else x.to_numpy(zero_copy_only=False).tolist() for x in values)


def decode_pieces(rows: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the token ids stand for; NULL ids give an empty text."""
    shipped = rows.sparkSession.sparkContext.broadcast(model)
    rows = rows.drop("decoded")

    def run(batches):
        decode = processor(shipped.value).decode
        for batch in batches:
            texts = [decode(x) or "" for x in id_lists(batch.column(ids))]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return map_arrow(rows, run, T.StructType([*rows.schema, T.StructField("decoded", T.StringType())]))
