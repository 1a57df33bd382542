"""Byte-level BPE token ids of whole texts, and the texts back from the ids.

A text of ordinary length is encoded in one step. A long one is cut into overlapping chunks that
different tasks split into pre-tokens. A chunk may begin inside a pre-token, but a few words on
its boundaries fall together with those of the chunk before; there the two are stitched, and the
pieces between the stitches are encoded on their own. Ids equal those of the text encoded whole.
"""

from __future__ import annotations

import base64
import functools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saltmarsh.llm.common import map_arrow, map_texts, saved

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern of the rank files: what may not be merged across.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 512
# The pattern looks at most three characters ahead of a boundary that follows a letter or digit.
LOOKAHEAD_CHARS = 3


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, or the 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).read_bytes()


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def boundaries(text: str, start: int, end: int) -> set[int]:
    """Where pre-tokens of ``text`` end after a letter or digit, from ``start`` to ``end``."""
    ends = (m.end() for m in regex.finditer(SPLIT_PATTERN, text))
    return {e for e in ends if start <= e <= min(end, len(text) - LOOKAHEAD_CHARS) and text[e - 1 : e].isalnum()}


def _ids(ranks):
    def make():
        encode = encoding(ranks.value).encode_ordinary
        return lambda texts: {"ids": pa.array([encode(t or "") for t in texts], pa.list_(pa.int32()))}

    return make


def _encode_long(docs: DataFrame, text: str, ranks, size: int, overlap: int) -> DataFrame:
    """``row, ids`` for texts of more than ``size`` characters, chunk by chunk."""

    def cut():
        return lambda texts: {"chunks": pa.array([[t[i : i + size + overlap] for i in range(0, len(t), size)] for t in texts], pa.list_(pa.string()))}

    def split():
        def work(chunks: list) -> dict[str, pa.Array]:
            head = [sorted(boundaries(c, 1, overlap)) for c in chunks]
            tail = [sorted(b - size for b in boundaries(c, size + 1, size + overlap)) for c in chunks]
            return {k: pa.array(v, pa.list_(pa.int32())) for k, v in (("head", head), ("tail", tail))}

        return work

    rest = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(text).alias("text"))
    # Written before use: the number given to a row must not change when a task is repeated.
    chunks = map_texts(rows, cut, "chunks array<string>").withColumn("n", F.monotonically_increasing_id())
    chunks = saved(chunks.select("row", "n", F.size("chunks").alias("of"), F.posexplode("chunks").alias("k", "text")), "chunks")
    spread = chunks.select("n", "k", "of", "text").repartition("n", "k")
    ends = saved(map_texts(spread, split, "head array<int>, tail array<int>"), "chunk-ends")
    # A chunk begins at the first boundary that it shares with the chunk before.
    before = ends.select("n", (F.col("k") + 1).alias("k"), F.col("tail").alias("left"))
    starts = ends.join(before, ["n", "k"]).select("n", "k", F.array_min(F.array_intersect("head", "left")).alias("start"))
    apart = starts.filter("start IS NULL").select("n").distinct()
    nexts = starts.select("n", (F.col("k") - 1).alias("k"), F.col("start").alias("stop"))
    pieces = chunks.join(apart, "n", "left_anti").join(starts, ["n", "k"], "left").join(nexts, ["n", "k"], "left")
    begin = F.coalesce("start", F.lit(0))
    pieces = pieces.withColumn("text", F.expr("substring(text, 1 + coalesce(start, 0))"))
    pieces = pieces.withColumn("text", F.when(F.col("stop").isNull(), F.col("text")).otherwise(F.col("text").substr(F.lit(1), F.col("stop") + size - begin)))
    # Without a shared boundary, as in one unbroken word, the text is put together and encoded whole.
    whole = chunks.join(apart, "n", "left_semi").withColumn("text", F.when(F.col("k") + 1 < F.col("of"), F.col("text").substr(1, size)).otherwise(F.col("text")))
    whole = _in_order(whole, "text").select("row", "n", F.lit(0).alias("k"), F.array_join("text", "").alias("text"))
    pieces = pieces.select("row", "n", "k", "text").unionByName(whole)
    ids = _in_order(map_texts(pieces, _ids(ranks), "ids array<int>"), "ids")
    return ids.select("row.*", F.flatten("ids").alias("ids"))


def _in_order(parts: DataFrame, column: str) -> DataFrame:
    """One row per text: what its parts hold, in their order. A text is one value, so this fits a row."""
    listed = F.sort_array(F.collect_list(F.struct("k", column)))
    return parts.groupBy("n").agg(F.min_by("row", "k").alias("row"), listed.alias("listed")).select("row", "n", F.col(f"listed.{column}").alias(column))


def encode(docs: DataFrame, ranks: bytes, text: str = "text", chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Replace the text of every row by ``ids``, its token ids, without special tokens.

    NULL counts as empty and gives no ids. Rows stay as they are, repeated ones too, and the
    other columns pass; a column already named ``ids`` is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.drop("ids") if text != "ids" else docs
    long = F.coalesce(F.length(text) > chunk_chars, F.lit(False))
    short = map_texts(docs.filter(~long), _ids(shipped), "ids array<int>", text)
    return short.unionByName(_encode_long(docs.filter(long), text, shipped, chunk_chars, overlap_chars))


def decode(rows: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; NULL ids give no bytes."""
    shipped = rows.sparkSession.sparkContext.broadcast(ranks)
    rows = rows.drop("decoded")

    def run(batches):
        tokens = encoding(shipped.value)
        table = np.array([tokens.decode_single_token_bytes(i) for i in range(tokens.n_vocab)], dtype=object)
        for batch in batches:
            # Ids are read as arrays: as Python numbers they would take more time than their encoding.
            lists = (x.values for x in batch.column(ids))
            texts = [b"" if x is None else b"".join(table[x.to_numpy()]) for x in lists]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return map_arrow(rows, run, T.StructType([*rows.schema, T.StructField("decoded", T.BinaryType())]))
