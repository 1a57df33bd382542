"""Salting: spreading a hot key over several tasks, and two-stage aggregation.

A salt is an extra small integer added to the grouping key. Stage one groups by key and
salt, so a hot key's rows are reduced by up to N tasks; stage two drops the salt and sums
the partial results per key. Because decimal sums and counts are exact, the two-stage
result equals the one-stage result for any salt assignment and any N >= 1.

Salts are hash draws over row-identifying columns (see ``saltmarsh.functions.draws``), so
re-running a task after a lost executor assigns the same salts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltmarsh.functions.draws import bucket_salt, salt_bucket


def add_salt(
    df: DataFrame,
    n: int,
    seed: int = 0,
    id_cols: Sequence[str] | None = None,
    name: str = "salt",
) -> DataFrame:
    """Add ``salt``, an int in ``0..n-1`` drawn uniformly per row from ``seed`` and ``id_cols``.

    ``id_cols`` should identify a row (default: all columns). The same seed gives the same
    salts however the input is partitioned.
    """
    cols = list(id_cols) if id_cols else list(df.columns)
    return df.withColumn(name, bucket_salt(salt_bucket(seed, *cols), n))


def with_salted_key(df: DataFrame, key: str = "r_name", salt: str = "salt", name: str = "salted_region") -> DataFrame:
    """Add ``key_salt`` text such as ``ASIA_7``; a NULL key gives the salt digits alone."""
    return df.withColumn(name, F.concat_ws("_", F.col(key), F.col(salt).cast("string")))


def repartition_with_id(df: DataFrame, n: int, *cols: str, name: str = "partition_id") -> DataFrame:
    """Hash-partition on ``cols`` into exactly ``n`` partitions and expose the partition number.

    The count is always given, so adaptive execution keeps ``n`` partitions and the
    placement is ``pmod(hash(cols), n)``.
    """
    return df.repartition(n, *cols).withColumn(name, F.spark_partition_id())


def partial_sum(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    measure: str = "revenue",
    name: str = "partial_revenue",
) -> DataFrame:
    """Stage one: sum ``measure`` per key and salt columns (NULL measures skipped)."""
    return df.groupBy(*keys, *salt_cols).agg(F.sum(measure).alias(name))


def final_sum(
    partials: DataFrame,
    keys: Sequence[str],
    partial: str = "partial_revenue",
    name: str = "total_revenue",
) -> DataFrame:
    """Stage two: drop the salt and sum the partial sums per key."""
    return partials.groupBy(*keys).agg(F.sum(partial).alias(name))


def two_stage_sum(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    seed: int = 0,
    id_cols: Sequence[str] | None = None,
    measure: str = "revenue",
    name: str = "total_revenue",
) -> DataFrame:
    """Salt every row with ``n`` salts, sum per (keys, salt), then per keys."""
    salted = add_salt(df, n, seed, id_cols, name="__salt")
    return final_sum(partial_sum(salted, keys, ["__salt"], measure), keys, name=name)


def hot_key_partials(
    df: DataFrame,
    key: str,
    hot_keys: DataFrame,
    n: int,
    measures: dict[str, Column],
    seed: int = 0,
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Stage one with only hot keys salted: sums of ``measures`` per (``key``, ``salt``).

    ``hot_keys`` holds one column ``key`` with a proven small number of rows (for example
    the result of a heavy-hitter sketch); it is broadcast to flag hot rows. Hot rows get a
    salt in ``0..n-1``, all others salt 0, so cold keys still produce one partial row per
    task while a hot key is reduced by up to ``n`` tasks.
    """
    cols = list(id_cols) if id_cols else list(df.columns)
    flags = F.broadcast(hot_keys.select(F.col(key).alias("__key")).distinct().withColumn("__hot", F.lit(True)))
    # Null-safe: rows without a key are one group too, and it may be a hot one.
    flagged = df.join(flags, F.col(key).eqNullSafe(F.col("__key")), "left")
    salt = F.when(F.col("__hot"), bucket_salt(salt_bucket(seed, *cols), n)).otherwise(F.lit(0))
    per_row = flagged.select(key, salt.alias("salt"), *[expr.alias(out) for out, expr in measures.items()])
    return per_row.groupBy(key, "salt").agg(*[F.sum(out).alias(out) for out in measures])


def salted_group_totals(
    df: DataFrame,
    key: str,
    hot_keys: DataFrame,
    n: int,
    measures: dict[str, Column],
    seed: int = 0,
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Per ``key``: sums of ``measures``, with only the keys in ``hot_keys`` salted (two stages).

    ``measures`` maps output names to per-row expressions; each is summed in both stages.
    """
    stage1 = hot_key_partials(df, key, hot_keys, n, measures, seed, id_cols)
    return stage1.groupBy(key).agg(*[F.sum(out).alias(out) for out in measures])


def bucket_counts(df: DataFrame, key: str, seed: int = 0, id_cols: Sequence[str] | None = None) -> DataFrame:
    """Rows per ``key`` and salt bucket: all that the placement of salted rows depends on."""
    bucket = salt_bucket(seed, *(id_cols or df.columns)).alias("bucket")
    return df.select(key, bucket).groupBy(key, "bucket").agg(F.count(F.lit(1)).alias("row_count"))


def placement_of_buckets(counts: DataFrame, key: str, salt_counts: Sequence[int], partitions: int) -> DataFrame:
    """``placement_by_salt_count`` from the ``bucket_counts`` of the rows."""
    tried = counts.withColumn("num_salts", F.explode(F.array(*[F.lit(int(c)) for c in salt_counts])))
    # Sum per salt first, so the salted key is built and hashed once per group.
    per_salt = tried.groupBy("num_salts", key, bucket_salt(F.col("bucket"), F.col("num_salts")).alias("salt"))
    salted = F.concat_ws("_", F.col(key), F.col("salt").cast("string"))
    partition = F.pmod(F.hash(salted), F.lit(partitions)).cast("int").alias("partition_id")
    placed = per_salt.agg(F.sum("row_count").alias("rows")).select("num_salts", partition, "rows")
    return placed.groupBy("num_salts", "partition_id").agg(F.sum("rows").alias("row_count"))


def placement_by_salt_count(
    df: DataFrame,
    key: str,
    salt_counts: Sequence[int],
    partitions: int,
    seed: int = 0,
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Rows per partition if the rows were salted with each of ``salt_counts`` salts and
    hash-partitioned on the salted key into ``partitions`` partitions.

    The placement is the one that ``repartition(partitions, salted_key)`` gives. Output:
    ``num_salts``, ``partition_id``, ``row_count`` (empty partitions absent).
    """
    return placement_of_buckets(bucket_counts(df, key, seed, id_cols), key, salt_counts, partitions)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot_keys: DataFrame,
    n: int,
    seed: int = 0,
    left_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Inner equi-join that spreads hot keys over ``n`` tasks.

    ``hot_keys`` (one column ``key``, a proven small number of rows such as a heavy-hitter
    result) is broadcast to flag hot rows on both sides. A hot left row gets a salt in
    ``0..n-1`` drawn from ``left_ids``; each hot right row is repeated once per salt; all
    other rows get salt 0. Joining on (key, salt) pairs every left row with every matching
    right row exactly once, so the result is the same bag as the plain join, while a hot
    key's left rows are split over ``n`` join partitions instead of one.
    """
    flags = F.broadcast(hot_keys.select(F.col("key")).distinct().withColumn("__hot", F.lit(True)))
    ids = list(left_ids) if left_ids else list(left.columns)
    lflag = flags.withColumnRenamed("key", "__lkey").withColumnRenamed("__hot", "__lhot")
    rflag = flags.withColumnRenamed("key", "__rkey").withColumnRenamed("__hot", "__rhot")
    lsalted = (
        left.join(lflag, left[left_key] == lflag["__lkey"], "left")
        .withColumn("__lsalt", F.when(F.col("__lhot"), bucket_salt(salt_bucket(seed, *ids), n)).otherwise(F.lit(0)))
        .drop("__lkey", "__lhot")
    )
    copies = F.when(F.col("__rhot"), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
    rsalted = (
        right.join(rflag, right[right_key] == rflag["__rkey"], "left")
        .withColumn("__rsalt", F.explode(copies))
        .drop("__rkey", "__rhot")
    )
    cond = (lsalted[left_key] == rsalted[right_key]) & (lsalted["__lsalt"] == rsalted["__rsalt"])
    return lsalted.join(rsalted, cond, "inner").drop("__lsalt", "__rsalt")
