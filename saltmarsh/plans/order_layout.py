"""Where order lines are kept: files that several filters can skip, and evenly filled partitions."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltmarsh.functions.draws import uniform_unit
from saltmarsh.operators.enrich import enrich_lineitems
from saltmarsh.operators.skew import union_all
from saltmarsh.plans.order_book import job_output
from saltmarsh.runtime import scratch_path, session_conf
from saltmarsh.sources import sinks
from saltmarsh.sources.order_book import load_order_book, read_table

LINE_ID = ("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice")

# --- files that a filter on any of several columns can skip ----------------------------------

# Each column in turn cuts every cell so far into this many of equal size.
CUTS = {"o_orderdate": 4, "o_custkey": 4, "l_partkey": 4}
# For tables that are read again at once.
SMALL_FILES = {"spark.sql.parquet.compression.codec": "zstd"}


def _spread(column: str, kind: str, level: int) -> Column:
    """The column as a number, with a draw below 1 added so that a frequent value can be cut too."""
    number = F.datediff(F.col(column), F.lit("1970-01-01")) if kind == "date" else F.col(column)
    return F.coalesce(number.cast("double"), F.lit(-1e12)) + uniform_unit(level, *LINE_ID)


def with_cells(rows: DataFrame, cuts: Mapping[str, int] = CUTS, name: str = "cell") -> DataFrame:
    """Number the cells of a curve through the space of several columns, all about equally full.

    The first column cuts the rows at its quantiles, the next cuts each of these parts at its own, and so
    on. A single value of any column then lies in few cells, however the columns depend on one another.
    Each level is one pass over its column that returns the quantiles of the cells so far.
    """
    kinds, cell = dict(rows.dtypes), F.lit(0)
    for level, (column, parts) in enumerate(cuts.items()):
        number = _spread(column, kinds[column], level)
        shares = F.lit([i / parts for i in range(1, parts)])
        bounds = rows.groupBy(cell.alias("cell")).agg(F.percentile_approx(number, shares, 10_000).alias("bounds"))
        known = {r.cell: r.bounds for r in bounds.collect()}
        listed = F.lit([known.get(i, [0.0] * (parts - 1)) for i in range(max(known, default=0) + 1)])
        cell = cell * parts + F.size(F.filter(F.get(listed, cell), lambda b: number > b))
    return rows.withColumn(name, cell)


def _write_cells(placed: DataFrame, files: int, out: str) -> None:
    """Write the rows of each ``cell`` from 0 to ``files - 1`` as one file, without the cell.

    Every task first writes its rows to the folders of their cells, and one task a cell then joins its files.
    Stored by column, wide rows take a fraction of what they take in a shuffle.
    """
    spark, folder = placed.sparkSession, scratch_path(placed.sparkSession, "cells")
    # With a file open for each cell, a task needn't sort its rows. It would at the limit itself.
    with session_conf(spark, {**SMALL_FILES, "spark.sql.maxConcurrentOutputFileWriters": str(files + 1)}):
        sinks.write_parquet(placed, folder, partition_by=["cell"])
    stored = spark.read.schema(placed.schema).parquet(folder)
    cells = [stored.where(F.col("cell") == i).drop("cell").coalesce(1) for i in range(files)]
    # Otherwise the union of single partitions is a single one.
    with session_conf(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        sinks.write_parquet(union_all(*cells), out)


def multi_filter_export(spark: SparkSession, root: str, output: str | None = None, cuts: Mapping[str, int] | None = None) -> DataFrame:
    """Write the enriched order lines so that a filter on date, buyer or product skips most files.

    Returns one row per file with its number, size and the range of each of the three columns:
    ``file_no, row_count, first_date, last_date, first_buyer, last_buyer, first_product, last_product``.
    Parquet keeps the same ranges in each file, so readers skip by them. With fewer rows than files,
    each row has a file of its own.
    """
    out = output or job_output(spark, "multi_filter_export", root)
    cuts, files = cuts or CUTS, 1
    for parts in cuts.values():
        files *= parts
    with session_conf(spark, SMALL_FILES):
        fact = sinks.write_and_read(spark, enrich_lineitems(load_order_book(spark, root)), scratch_path(spark, "enriched-lines"))
    if fact.limit(files).count() < files:
        placed = fact.withColumn("cell", F.row_number().over(Window.orderBy(*LINE_ID)) - 1)
    else:
        placed = with_cells(fact, cuts)
    _write_cells(placed, files, out)
    number = F.regexp_extract("_metadata.file_name", r"^part-([0-9]+)", 1).cast("int")
    ranges = {"date": "o_orderdate", "buyer": "o_custkey", "product": "l_partkey"}
    ends = [f(c).alias(f"{end}_{what}") for what, c in ranges.items() for end, f in (("first", F.min), ("last", F.max))]
    return spark.read.parquet(out).groupBy(number.alias("file_no")).agg(F.count(F.lit(1)).alias("row_count"), *ends)


# --- partitions filled by weight ---------------------------------------------------------------

# Products below this share of the rows stay whole. They are weighed in this many groups a partition.
WHOLE_SHARE, GROUPS = 0.01, 100


def pack(sizes: Sequence[float], bins: int) -> list[int]:
    """Bin of each item: the largest items first, each into the emptiest bin."""
    filled = [(0.0, i) for i in range(bins)]
    placed = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        weight, place = filled[0]
        heapq.heapreplace(filled, (weight + sizes[item], place))
        placed[item] = place
    return placed


def even_partitions(rows: DataFrame, key: str, identity: Sequence[str], partitions: int, name: str = "partition_id") -> DataFrame:
    """Deal ``rows`` to equally full partitions by ``key`` and add the partition's number.

    Rows are counted by key first. Only keys with at least ``WHOLE_SHARE`` of all rows can be cut: into as
    many whole partitions as they fill, and a rest. The other keys are weighed in groups by their hash,
    so the driver packs a fixed number of items, whatever the number of keys. A row's part of a cut
    key is drawn from the columns ``identity``, which a repeated task draws alike.
    """
    spark = rows.sparkSession
    group = F.pmod(F.xxhash64(key), F.lit(partitions * GROUPS)).cast("int")
    counts = sinks.write_and_read(spark, rows.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n")), scratch_path(spark, "key-counts"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    mean = max(total / partitions, 1)
    heavy = [(r.key, r.n) for r in counts.where(F.col("n") >= WHOLE_SHARE * total).collect()]
    light = counts.where(F.col("n") < WHOLE_SHARE * total).withColumnRenamed("key", key).groupBy(group.alias("group")).agg(F.sum("n").alias("n"))
    weights = {r["group"]: r.n for r in light.collect()}
    pieces = [(k, size) for k, n in heavy for size in [mean] * int(n // mean) + [n % mean] if size]
    placed = pack([size for _, size in pieces] + [weights.get(g, 0) for g in range(partitions * GROUPS)], partitions)
    cut = {k: [] for k, _ in heavy}
    for (k, size), place in zip(pieces, placed):
        cut[k].append((place, size))
    ends = []
    for k, n in heavy:
        upto = 0.0
        for place, size in cut[k]:
            upto += size / n
            ends.append((k, upto, place))
    kind = rows.schema[key].dataType.simpleString()
    parts = spark.createDataFrame(ends, f"cut_key {kind}, upto double, place int").groupBy("cut_key")
    parts = parts.agg(F.sort_array(F.collect_list(F.struct("upto", "place"))).alias("parts"))
    drawn = uniform_unit(0, *identity)
    # The last part also takes what rounding leaves above it.
    own = F.coalesce(F.get(F.filter("parts", lambda p: p.upto > drawn), F.lit(0)), F.element_at("parts", -1)).place
    whole = F.get(F.lit(placed[len(pieces) :]), group)
    dealt = rows.join(F.broadcast(parts), F.col(key).eqNullSafe(F.col("cut_key")), "left")
    dealt = dealt.withColumn(name, F.when(F.col("parts").isNotNull(), own).otherwise(whole).cast("int")).select(*rows.columns, name)
    return dealt.repartitionById(partitions, F.col(name))


def even_product_partitions(spark: SparkSession, root: str, partitions: int = 20) -> DataFrame:
    """The order lines in equally full partitions by product, with ``partition_id``.

    A product that is too large for one partition is cut; all others stay together.
    """
    return even_partitions(read_table(spark, root, "order_lines"), "l_partkey", LINE_ID, partitions)
