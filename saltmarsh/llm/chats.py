"""Render logged conversations as training text, once for each conversation.

Chat services often log a conversation again after every turn. Each log then begins with all
earlier ones. A rolling hash over the turns names every beginning of every conversation; one
whose whole hash is the beginning of a longer conversation is left out before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Turns that are hashed, ordered and rendered together; longer conversations take several parts.
PART_TURNS = 256


def _clean(turns: DataFrame) -> DataFrame:
    rows = turns.select(
        "conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.withColumn("part", F.floor(F.col("turn") / PART_TURNS)).withColumn("text_sha", F.sha2("text", 256))
    # Copies of a log line count once.
    return rows.dropDuplicates(["conv_id", "turn", "role", "text_sha"])


def _mark(lane: int) -> Column:
    """Hash of one turn at its place; those of several turns combine by exclusive or."""
    return F.xxhash64(F.lit(lane), "turn", "role", "text_sha")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that are neither the beginning of a longer one nor a repeat.

    Returns ``conv_id, n_turns, n_copies``. Of equal conversations the smallest ``conv_id`` stays.
    Turns are equal when turn number, role and text are; rows that share a number belong together.
    """
    return _maximal(_clean(turns))


def _maximal(rows: DataFrame) -> DataFrame:
    marks = rows.select("conv_id", "part", "turn", _mark(0).alias("x"), _mark(1).alias("y"))
    parts = marks.groupBy("conv_id", "part").agg(
        F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.count("*").alias("n"), F.max("turn").alias("last")
    )
    whole = parts.groupBy("conv_id").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("n").alias("n_turns"), F.max("last").alias("last"))
    # Rolling hashes: within a part over its turns, and before that over the earlier parts.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("conv_id", "part", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "xy"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rolling = marks.select("conv_id", "part", "turn", *(F.bit_xor(c).over(so_far).alias(f"{c}_part") for c in "xy"))
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    prefixes = rolling.join(before, same(rolling, before, "conv_id", "part")).join(
        whole.select(F.col("conv_id").alias("of"), F.col("last")), rolling.conv_id.eqNullSafe(F.col("of"))
    )
    prefixes = prefixes.filter("turn < last").select(
        F.col("x_part").bitwiseXOR(F.col("x_before")).alias("x"), F.col("y_part").bitwiseXOR(F.col("y_before")).alias("y")
    )
    longest = whole.join(prefixes.distinct(), ["x", "y"], "left_anti")
    return longest.groupBy("x", "y", "n_turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")).select("conv_id", "n_turns", "n_copies")


def render(role: Column, text: Column) -> Column:
    """One turn between markers. Markers inside a text are broken up, so no turn can pose as another."""
    plain = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), plain(role), F.lit("\n"), plain(text), F.lit("<|im_end|>\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation: ``conv_id, part, n_turns, n_copies, text``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read. A conversation is one
    row, or one for every ``PART_TURNS`` turn numbers, so its length has no limit. A NULL text is
    empty, a NULL role ``unknown``, a NULL turn number comes first; rows with a NULL ``conv_id``
    form one conversation. ``n_copies`` counts the equal conversations that a row stands for.
    """
    rows = _clean(turns)
    kept = _maximal(rows).withColumnRenamed("conv_id", "kept_id")
    segments = rows.select("conv_id", "part", "turn", "role", render(F.col("role"), F.col("text")).alias("text"))
    segments = segments.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return segments.groupBy("conv_id", "part", "n_turns", "n_copies").agg(F.array_join(ordered["text"], "").alias("text"))
