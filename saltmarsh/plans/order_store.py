"""Stored forms of the order book that save later jobs work.

``order_book_by_key`` keeps orders and order lines side by side by order key, so that joining them
moves neither. ``start_revenue_totals`` and ``update_revenue_totals`` keep the revenue report current
while orders change, from the changed orders alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.functions.money import line_revenue
from saltmarsh.operators.enrich import LINE_ORDER, inner_join, order_dimension, with_order_year
from saltmarsh.operators.revenue import GROUP_KEYS
from saltmarsh.plans.order_book import job_output
from saltmarsh.sources import sinks
from saltmarsh.sources.order_book import read_table

# --- orders and lines by order key -----------------------------------------------------------

BUCKETS = 20
BY_KEY = {"purchase_orders": "o_orderkey", "order_lines": "l_orderkey"}


def _catalog_name(path: str) -> str:
    return "by_key_" + hashlib.md5(path.encode()).hexdigest()


def store_by_key(df: DataFrame, key: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Store ``df`` at ``path`` in ``buckets`` buckets by ``key``, replacing earlier output.

    Equal keys have the same bucket in every table stored with as many buckets. The table is entered in
    the session's catalog; ``open_by_key`` enters it in a later session.
    """
    # One task a bucket, so that a bucket is one file.
    sinks.write_parquet(df.limit(0), path)
    open_by_key(df.sparkSession, key, path, buckets)
    name = _catalog_name(path)
    df.repartition(buckets, key).write.mode("overwrite").insertInto(name)
    return df.sparkSession.table(name)


def open_by_key(spark: SparkSession, key: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """The table that ``store_by_key`` stored at ``path``, with what the planner must know of its buckets."""
    name = _catalog_name(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    clustered = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {clustered} LOCATION '{path}'")
    return spark.table(name)


# The same from the original tables, without the bucket numbers.
ORDER_BOOK_BY_KEY_SQL = """
WITH l AS (SELECT l_orderkey, count(*) AS line_count,
                  sum(l_extendedprice::DECIMAL(15,2) * (1 - l_discount::DECIMAL(15,2))) AS revenue
           FROM order_lines GROUP BY l_orderkey)
SELECT o_orderkey, coalesce(line_count, 0) AS line_count, revenue::DECIMAL(38,4) AS revenue
FROM (SELECT DISTINCT o_orderkey FROM purchase_orders) LEFT JOIN l ON l_orderkey = o_orderkey
"""


def order_book_by_key(spark: SparkSession, root: str, output: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Store orders and order lines by order key and total each order from the stored tables.

    Returns ``o_orderkey, bucket, line_count, revenue``, one row per order. Neither the totals nor the
    join moves a row between tasks. On a cluster, ``buckets`` should be at least the number of shuffle
    partitions, or the planner may prefer to deal the rows anew.
    """
    out = output or job_output(spark, "order_book_by_key", root)
    orders, lines = (store_by_key(read_table(spark, root, t), key, f"{out}/{t}", buckets) for t, key in BY_KEY.items())
    totals = lines.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("line_count"), F.sum(line_revenue()).alias("revenue"))
    found = orders.select("o_orderkey").distinct().join(totals, F.col("o_orderkey") == F.col("l_orderkey"), "left")
    return found.select(
        "o_orderkey",
        # How Spark numbers the buckets of a stored table.
        F.pmod(F.hash("o_orderkey"), F.lit(buckets)).alias("bucket"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.col("revenue").cast("decimal(38,4)").alias("revenue"),
    )


# --- revenue under changed orders ------------------------------------------------------------

_SUMS = {"revenue": "decimal(38,4)", "lines": "bigint", "valued": "bigint"}
PART = "struct<r_name: string, order_year: int, revenue: decimal(38,4), lines: bigint, valued: bigint>"


def _order_parts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What each order adds to the totals: ``o_orderkey, parts``, a part for each region and year.

    An order has more than one part only if its rows, or those of its buyer, disagree.
    """
    value = line_revenue()
    lines = tables["lines"].groupBy("l_orderkey").agg(F.sum(value).alias("revenue"), F.count(F.lit(1)).alias("lines"), F.count(value).alias("valued"))
    orders = order_dimension(*(tables[t] for t in ("orders", "customers", "nations", "regions"))).select("o_orderkey", "o_orderdate", "r_name")
    parts = with_order_year(inner_join(lines, orders, *LINE_ORDER)).groupBy("o_orderkey", *GROUP_KEYS)
    parts = parts.agg(*(F.sum(c).cast(kind).alias(c) for c, kind in _SUMS.items()))
    return parts.groupBy("o_orderkey").agg(F.collect_list(F.struct(*GROUP_KEYS, *_SUMS)).cast(f"array<{PART}>").alias("parts"))


def _added(parts: DataFrame, sign: int = 1) -> DataFrame:
    rows = parts.select(F.explode("parts").alias("part")).select("part.*")
    return rows.select(*GROUP_KEYS, *((F.col(c) * sign).cast(kind).alias(c) for c, kind in _SUMS.items()))


def _write_totals(added: DataFrame, store: str, version: int) -> DataFrame:
    totals = added.groupBy(*GROUP_KEYS).agg(*(F.sum(c).cast(kind).alias(c) for c, kind in _SUMS.items()))
    sinks.write_parquet(totals.where("lines > 0"), f"{store}/totals/version={version}")
    return read_revenue_totals(added.sparkSession, store)


def start_revenue_totals(tables: Mapping[str, DataFrame], store: str) -> DataFrame:
    """Store the revenue per region and year, and what each order adds to it, as a new version.

    ``tables`` maps the roles lines, orders, customers, nations and regions to frames.
    """
    spark = tables["lines"].sparkSession
    version = sinks.latest_version(spark, f"{store}/totals") + 1
    whole = _order_parts(tables).withColumn("whole", F.lit(True))
    parts = sinks.write_and_read(spark, whole, f"{store}/orders/version={version}")
    return _write_totals(_added(parts), store, version)


def update_revenue_totals(changed: Mapping[str, DataFrame], keys: DataFrame, store: str) -> DataFrame:
    """Bring the stored totals up to date with the orders whose keys are in ``keys`` (``o_orderkey``).

    ``changed`` holds all present rows of these orders and their lines, none for a deleted order, and the
    whole tables of buyers, nations and regions. What the orders added before is taken off and what they
    add now is put on, so a change that is delivered again changes nothing, and changes to different
    orders may come in any order. Other orders and their lines are not read, only the small stored
    table of what each order adds. The new version counts once its totals are written.

    Changed buyers or nations need ``start_revenue_totals`` again, which also merges the versions.
    """
    spark = keys.sparkSession
    version = sinks.latest_version(spark, f"{store}/totals")
    if not version:
        raise ValueError(f"no revenue totals are stored under {store}")
    keys = keys.select("o_orderkey").where("o_orderkey IS NOT NULL").distinct()
    of_keys = dict(changed)
    of_keys["orders"] = changed["orders"].join(keys, "o_orderkey", "left_semi")
    of_keys["lines"] = changed["lines"].join(keys.withColumnRenamed("o_orderkey", "l_orderkey"), "l_orderkey", "left_semi")
    now = keys.join(_order_parts(of_keys), "o_orderkey", "left")
    now = now.select("o_orderkey", F.coalesce("parts", F.array().cast(f"array<{PART}>")).alias("parts"), F.lit(False).alias("whole"))
    stored = spark.read.parquet(f"{store}/orders").where(F.col("version") <= version)
    start = stored.where("whole").agg(F.max("version")).first()[0] or 0
    before = stored.where(F.col("version") >= start).join(keys, "o_orderkey", "left_semi")
    before = before.groupBy("o_orderkey").agg(F.max_by("parts", "version").alias("parts"))
    now = sinks.write_and_read(spark, now, f"{store}/orders/version={version + 1}")
    totals = spark.read.parquet(f"{store}/totals/version={version}")
    return _write_totals(totals.unionByName(_added(before, -1)).unionByName(_added(now)), store, version + 1)


def read_revenue_totals(spark: SparkSession, store: str) -> DataFrame:
    """The current ``r_name, order_year, total_revenue``; NULL where no line has a price and discount."""
    totals = spark.read.parquet(f"{store}/totals/version={sinks.latest_version(spark, f'{store}/totals')}")
    return totals.select(*GROUP_KEYS, F.when(F.col("valued") > 0, F.col("revenue")).alias("total_revenue"))
