"""Exact duplicates that stay cheap when one text fills a third of the corpus.

Texts are compared after each run of ASCII white space has become one space. Copies are first
combined inside each task, then within salted groups (so a hot text is spread over many tasks),
and the winners of the salts are combined once more. Every stage groups by the full text beside
its digest, so two different texts never merge, not even if their digests were equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltmarsh.llm.common import ASCII_SPACES, saved
from saltmarsh.runtime import bounded_broadcast

SALTS = 32


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _normalised(docs: DataFrame, doc_id: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.regexp_replace(F.coalesce(F.col(text), F.lit("")), ASCII_SPACES, " ").alias("content"),
    )
    return rows.withColumn("digest", digest(F.col("content")))


def _winners(rows: DataFrame, salts: int) -> DataFrame:
    """One row per distinct content: ``digest, content, keep_id, group_size``."""
    salted = rows.groupBy(
        "digest", "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    ).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return salted.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def exact_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    salts: int = SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Name, for every row of ``docs``, the row that stands for its text.

    Returns ``doc_id, digest, keep_id, group_size, kept``, one row per input row. ``keep_id`` is
    the smallest id among equal texts. A NULL text counts as empty. Rows that repeat an id and
    text count each and are flagged alike. A NULL id loses to any other; rows of a text that has
    only NULL ids are all kept. Other columns of ``docs`` are not read.
    """
    rows = _normalised(docs, doc_id, text, digest)
    winners = saved(_winners(rows, salts).drop("content"), "exact-winners")
    clashing = winners.groupBy("digest").count().filter("count > 1").select("digest")
    if clashing.isEmpty():
        return _flagged(rows.drop("content").join(winners, "digest"))
    # Different texts share a digest: for these digests the text itself is the join key.
    clashing = saved(clashing, "exact-clashes")
    alone = rows.join(clashing, "digest", "left_anti").drop("content").join(winners, "digest")
    shared = rows.join(clashing, "digest", "left_semi")
    return _flagged(alone).unionByName(
        _flagged(shared.join(_winners(shared, salts), ["digest", "content"]).drop("content"))
    )


def _flagged(found: DataFrame) -> DataFrame:
    return found.select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def without_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    Follows ``exact_copies``; of rows that repeat the id and text that stays, one remains. Only ids and
    digests of what goes are looked up, so the rows themselves move only if these are many.
    """
    found = saved(exact_copies(docs, doc_id, text).select("doc_id", "digest", "kept"), "exact-copies")
    repeated = found.filter("kept").groupBy("doc_id", "digest").count().filter("count > 1").select("doc_id", "digest")
    dropped = saved(found.filter("NOT kept").select("doc_id", "digest").distinct(), "exact-dropped")
    content = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), ASCII_SPACES, " ")
    # The whole row travels as one struct, so no column of docs can clash with the join's own.
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), sha256(content).alias("sha"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("digest"))
    left = rows.join(bounded_broadcast(dropped), same, "left_anti")
    repeated = saved(repeated, "exact-repeated")
    if not repeated.isEmpty():
        once = left.join(repeated, same, "left_semi").dropDuplicates(["id", "sha"])
        left = left.join(repeated, same, "left_anti").unionByName(once)
    return left.select("row.*")
