"""Differences between two exports of a table, found from the top of a tree of hashes.

An export is stored with a digest for every small range of keys. The digests of many small ranges add
up to that of a large one. Two exports are compared by large ranges first, then by the small ranges of
those that differ, and only the rows of small ranges that differ are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.runtime import bounded_broadcast
from saltmarsh.sources import sinks

# Keys of a small range, and small ranges of a large one.
SMALL, LARGE = 16, 4096
_DIGEST = ("n", "x", "y")


def _range(key: str) -> Column:
    return F.floor(F.col(key) / SMALL)


def _differing(old: DataFrame, new: DataFrame, by: str) -> DataFrame:
    """Values of ``by`` whose digests differ between the two, or that only one of them has."""
    sides = [d.groupBy(by).agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")) for d in (old, new)]
    left, right = (d.select(by, F.struct(*_DIGEST).alias(side)) for d, side in zip(sides, ("old", "new")))
    return left.join(right, by, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(by)


def store_export(df: DataFrame, key: str, path: str) -> None:
    """Write the distinct rows of ``df`` and their digests by ranges of the integer ``key`` under ``path``.

    Earlier output there is replaced. Keys must not be NULL.
    """
    rows = sinks.write_and_read(df.sparkSession, df.distinct().repartitionByRange(key).sortWithinPartitions(key), f"{path}/rows")
    # A hash skips NULLs, so it also takes in which columns have one.
    whole = [F.array(*(F.col(c).isNull() for c in rows.columns)), *rows.columns]
    digests = rows.select(_range(key).alias("small"), F.xxhash64(F.lit(0), *whole).alias("x"), F.xxhash64(F.lit(1), *whole).alias("y"))
    digests = digests.groupBy("small").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    sinks.write_parquet(digests.withColumn("large", F.floor(F.col("small") / LARGE)), f"{path}/digests")


def differing_ranges(spark: SparkSession, old: str, new: str) -> DataFrame:
    """The small ranges of keys, as ``small``, in which the exports stored at the two paths differ."""
    digests = [spark.read.parquet(f"{path}/digests") for path in (old, new)]
    large = bounded_broadcast(_differing(*digests, "large"))
    return _differing(*(d.join(large, "large", "left_semi") for d in digests), "small")


def export_differences(spark: SparkSession, old: str, new: str, key: str) -> DataFrame:
    """Rows that were added, removed or changed between the exports stored at ``old`` and ``new``.

    Returns ``key``, ``difference`` (added, removed or changed) and ``changed_columns``, the names of the
    columns that differ, in the table's order and joined by commas; NULL unless changed. NULL equals NULL
    alone. Both exports have the same columns and each key once.
    """
    ranges = bounded_broadcast(differing_ranges(spark, old, new))
    sides = [spark.read.parquet(f"{path}/rows").withColumn("small", _range(key)).join(ranges, "small", "left_semi").drop("small") for path in (old, new)]
    columns = [c for c in sides[0].columns if c != key]
    a, b = (d.select(F.col(key), F.struct(*columns).alias(side)) for d, side in zip(sides, ("old", "new")))
    changed = F.concat_ws(",", *(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    found = a.join(b, key, "full").withColumn("changed_columns", F.when(both, changed))
    difference = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return found.where(~both | (F.col("changed_columns") != "")).select(key, difference.alias("difference"), "changed_columns")
