"""Prepare a corpus for training, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents it leaves, with their columns
unchanged; the last one adds the token ids. ``run`` writes what each stage returns and gives the
next one the written table, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.llm.byte_pairs import decode, encode, read_ranks
from saltmarsh.llm.common import saved
from saltmarsh.llm.contamination import without_contaminated
from saltmarsh.llm.exact_copies import without_exact_copies
from saltmarsh.llm.near_copies import without_near_copies
from saltmarsh.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out the documents that score as toxic, learning from the table ``labels``."""
    return without_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each text."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out the documents that hold an item of the table ``benchmark``."""
    return without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add ``ids``, the token ids, and ``n_tokens``; ``text`` is what the ids decode to."""
    ranks = read_ranks()
    # Each written at once, so that an executor holds the Python workers and small batches of one step at a time.
    coded = saved(decode(saved(encode(docs, ranks), "token-ids"), ranks), "decoded-ids")
    text = F.decode("decoded", "UTF-8").alias("text")
    rest = [c for c in docs.columns if c not in ("text", "ids", "n_tokens", "decoded")]
    return coded.select(*rest, text, "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
