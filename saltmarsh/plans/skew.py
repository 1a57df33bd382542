"""Skew jobs: build the skewed 1996 set, measure placement, and total it with salting.

The skewed set follows one recipe throughout: enriched lines of 1996 orders with their
revenue; every ASIA line three times; the first 50 other lines (non-NULL region) in
(l_orderkey, l_linenumber, l_partkey, l_suppkey, l_extendedprice) order; and copies of the
first 5 of those relabelled AUSTRALIA.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.functions.draws import SALT_BITS
from saltmarsh.functions.money import line_revenue
from saltmarsh.operators import diagnostics, enrich, revenue, salting, skew
from saltmarsh.plans.order_book import ENRICHED_LINES_SQL, REVENUE_BY_REGION_YEAR_SQL, job_output, lines_of_year
from saltmarsh.runtime import partitions_for, session_conf, shared_dir
from saltmarsh.sources import sinks
from saltmarsh.sources.order_book import ORDER_BOOK, load_order_book, read_table

HOT_KEY = "ASIA"
NEW_KEY = "AUSTRALIA"
YEAR = 1996
MULTIPLIER = 3
COLD_ROWS = 50
RELABEL_ROWS = 5

BASE_COLUMNS = (
    "l_orderkey",
    "l_linenumber",
    "l_partkey",
    "l_suppkey",
    "l_extendedprice",
    "l_discount",
    "n_regionkey",
    "r_regionkey",
    "r_name",
    "order_year",
    "revenue",
)
# Columns that identify a row of the skewed set, for repeatable salts.
SALT_ID = ("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice", "l_discount", "r_name", "copy_index", "repeat")


def year_lines(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Enriched lines of one order year with their revenue (the base of the skewed set)."""
    return revenue.with_line_revenue(lines_of_year(spark, root, year)).select(*BASE_COLUMNS)


def skewed_set(spark: SparkSession, root: str, copy_col: str | None = None) -> DataFrame:
    """The skewed 1996 set (hot rows x3, 50 cold rows, 5 relabelled copies)."""
    return skew.inject_skew(
        year_lines(spark, root),
        "r_name",
        HOT_KEY,
        MULTIPLIER,
        NEW_KEY,
        COLD_ROWS,
        RELABEL_ROWS,
        copy_col=copy_col,
    )


def numbered_set(spark: SparkSession, root: str) -> DataFrame:
    """The skewed set with ``copy_index`` and ``repeat``, which tell all equal rows apart."""
    partitions = partitions_for(read_table(spark, root, ORDER_BOOK.lines))
    return skew.number_copies(skewed_set(spark, root, copy_col="copy_index"), "repeat", partitions)


def salted_set(spark: SparkSession, root: str, n: int, seed: int = 0) -> DataFrame:
    """The skewed set with a repeatable salt in ``0..n-1``, drawn for each row and each copy."""
    return salting.add_salt(numbered_set(spark, root), n, seed, SALT_ID).drop("repeat")


# --- the pieces of the skewed set ---------------------------------------------------------

YEAR_LINES_SQL = ENRICHED_LINES_SQL + """
, base AS (
  SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_extendedprice, l_discount, n_regionkey, r_regionkey,
         r_name, order_year, CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(32,4)) AS revenue
  FROM fact WHERE o_orderdate >= DATE '1996-01-01' AND o_orderdate < DATE '1997-01-01'
), cold AS (
  SELECT * FROM base WHERE r_name IS NOT NULL AND r_name <> 'ASIA'
), cold50 AS (
  SELECT *, row_number() OVER (ORDER BY l_orderkey, l_linenumber, l_partkey, l_suppkey, l_extendedprice NULLS LAST,
                                        l_discount NULLS LAST, n_regionkey NULLS LAST, r_regionkey NULLS LAST) AS position
  FROM cold ORDER BY position LIMIT 50
), hot AS (
  SELECT * FROM base WHERE r_name = 'ASIA'
)
"""

FILTER_HOT_KEY_SQL = YEAR_LINES_SQL + """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, r_name, order_year, revenue FROM hot
"""

FILTER_COLD_KEYS_SQL = YEAR_LINES_SQL + """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, r_name, order_year, revenue FROM cold
"""

LIMIT_COLD_ROWS_SQL = YEAR_LINES_SQL + """
SELECT CAST(position AS INTEGER) AS position, l_orderkey, l_linenumber, l_partkey, l_suppkey, l_extendedprice, r_name,
       position <= 5 AS in_first_five
FROM cold50 ORDER BY position
"""

RELABEL_KEY_SQL = YEAR_LINES_SQL + """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, n_regionkey, r_regionkey, 'AUSTRALIA' AS r_name
FROM cold50 WHERE position <= 5
"""

REPLICATE_ROWS_SQL = YEAR_LINES_SQL + """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, r_name, order_year, revenue
FROM hot, range(3)
"""

SKEWED_SET_SQL = YEAR_LINES_SQL + """
, skewed AS (
  SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, n_regionkey, r_name, order_year, revenue FROM cold50
  UNION ALL
  SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, n_regionkey, r_name, order_year, revenue FROM hot, range(3)
  UNION ALL
  SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, n_regionkey, 'AUSTRALIA', order_year, revenue
  FROM cold50 WHERE position <= 5
)
"""

INJECT_SKEW_SQL = SKEWED_SET_SQL + "SELECT * FROM skewed"

UNION_ALL_SQL = SKEWED_SET_SQL + "SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, r_name FROM skewed"

SKEWED_REVENUE_JOB_SQL = SKEWED_SET_SQL + """
SELECT r_name, order_year, COUNT(*) AS cnt, CAST(SUM(revenue) AS DECIMAL(38,4)) AS total_revenue
FROM skewed GROUP BY r_name, order_year
"""

SALTED_REVENUE_JOB_SQL = SKEWED_SET_SQL + """
SELECT r_name, order_year, CAST(SUM(revenue) AS DECIMAL(38,4)) AS total_revenue
FROM skewed GROUP BY r_name, order_year
"""

# Salting never changes totals: the two-stage sum over the whole fact is the plain one.
SALTED_FINAL_SUM_SQL = REVENUE_BY_REGION_YEAR_SQL


SALTED_LINE_SUM_SQL = ENRICHED_LINES_SQL + """
SELECT r_name, order_year, COUNT(*) AS line_count,
       CAST(SUM(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(32,4))) AS DECIMAL(38,4)) AS total_revenue
FROM fact GROUP BY r_name, order_year
"""


def filter_hot_key(spark: SparkSession, root: str) -> DataFrame:
    """Enriched 1996 lines whose region is ASIA."""
    return skew.filter_hot_key(year_lines(spark, root), "r_name", HOT_KEY).select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "r_name", "order_year", "revenue"
    )


def filter_cold_keys(spark: SparkSession, root: str) -> DataFrame:
    """Enriched 1996 lines whose region is not ASIA; NULL regions dropped."""
    return skew.filter_cold_keys(year_lines(spark, root), "r_name", HOT_KEY).select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "r_name", "order_year", "revenue"
    )


def limit_cold_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 50 cold 1996 lines in a fixed order, flagging the first 5."""
    cold = skew.first_rows(skew.filter_cold_keys(year_lines(spark, root), "r_name", HOT_KEY), COLD_ROWS)
    ranked = skew.with_position(cold)
    return ranked.select(
        "position",
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_suppkey",
        "l_extendedprice",
        "r_name",
        (F.col("position") <= RELABEL_ROWS).alias("in_first_five"),
    ).orderBy("position")


def relabel_key(spark: SparkSession, root: str) -> DataFrame:
    """The first 5 cold 1996 lines with their region name overwritten as AUSTRALIA."""
    cold = skew.filter_cold_keys(year_lines(spark, root), "r_name", HOT_KEY)
    first = skew.first_rows(skew.first_rows(cold, COLD_ROWS), RELABEL_ROWS)
    return skew.relabel_key(first, "r_name", NEW_KEY).select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "n_regionkey", "r_regionkey", "r_name"
    )


def replicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each ASIA 1996 line repeated three times, reading the input once."""
    hot = skew.filter_hot_key(year_lines(spark, root), "r_name", HOT_KEY)
    return skew.replicate_rows(hot, MULTIPLIER).select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "r_name", "order_year", "revenue"
    )


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Cold, replicated hot and relabelled rows concatenated by column name."""
    return skewed_set(spark, root).select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "r_name")


def inject_skew(spark: SparkSession, root: str) -> DataFrame:
    """The skewed 1996 set."""
    return skewed_set(spark, root).select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "n_regionkey", "r_name", "order_year", "revenue"
    )


def sample_cold_keys(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable 1% sample of the cold 1996 lines (the alternative to the first 50)."""
    cold = skew.filter_cold_keys(year_lines(spark, root), "r_name", HOT_KEY)
    ids = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice", "l_discount", "r_name"]
    columns = list(dict.fromkeys([*ids, "order_year"]))
    return skew.sample_rows(skew.number_copies(cold.select(*columns)), fraction, seed, [*ids, "copy_number"]).select(
        "l_orderkey", "l_linenumber", "l_partkey", "r_name", "order_year", "l_extendedprice", "l_discount"
    )


def skewed_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count and revenue per region and year of the skewed 1996 set."""
    return skewed_set(spark, root).groupBy("r_name", "order_year").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("revenue").alias("total_revenue")
    )


# --- salting ----------------------------------------------------------------------------


def add_salt(spark: SparkSession, root: str, n: int = 6, seed: int = 0) -> DataFrame:
    """The skewed set with a uniform salt in 0..5 per row."""
    return salted_set(spark, root, n, seed).select(
        "l_orderkey", "l_linenumber", "r_name", "order_year", "revenue", "salt"
    )


def salted_key(spark: SparkSession, root: str, n: int = 20, seed: int = 0) -> DataFrame:
    """The skewed set salted with 20 salts and the text key ``region_salt``."""
    return salting.with_salted_key(salted_set(spark, root, n, seed)).select(
        "l_orderkey", "l_linenumber", "r_name", "order_year", "revenue", "salt", "salted_region"
    )


def salted_partial_sum(spark: SparkSession, root: str, n: int = 6, seed: int = 0) -> DataFrame:
    """Stage one over 6 salts: revenue per region, year and salt."""
    return salting.partial_sum(salted_set(spark, root, n, seed), ["r_name", "order_year"], ["salt"])


def salted_key_partial_sum(spark: SparkSession, root: str, n: int = 20, seed: int = 0) -> DataFrame:
    """Stage one over 20 salts, grouped by region, year and the salted text key."""
    salted = salting.with_salted_key(salted_set(spark, root, n, seed))
    return salting.partial_sum(salted, ["r_name", "order_year"], ["salted_region"])


def salted_final_sum(spark: SparkSession, root: str, n: int = 6, seed: int = 0) -> DataFrame:
    """Two-stage salted revenue per region and year over the whole enriched fact.

    Lines are summed per order before the join; the salt is drawn per order (all lines of
    an order share it), then partial sums per (region, year, salt) are summed per
    (region, year). Equal to ``revenue_by_region_year`` for any salts.
    """
    return revenue.salted_region_year_totals(load_order_book(spark, root), n, seed)


def salted_line_sum(spark: SparkSession, root: str, n: int = 6, seed: int = 0) -> DataFrame:
    """Rows and revenue per region and year in two stages, with a salt drawn for every line.

    Even one huge order, or many copies of a line, is spread over all salts before anything is
    summed. The totals equal the unsalted ones for any salts.
    """
    fact = revenue.with_line_revenue(enrich.enrich_lineitems(enrich.dealt_by_order(load_order_book(spark, root))))
    ids = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "o_custkey", "r_name", "order_year", "revenue"]
    salted = salting.add_salt(skew.number_copies(fact.select(*ids)), n, seed, [*ids, "copy_number"])
    partial = salted.groupBy("r_name", "order_year", "salt").agg(F.count(F.lit(1)).alias("line_count"), F.sum("revenue").alias("revenue"))
    return partial.groupBy("r_name", "order_year").agg(
        F.sum("line_count").alias("line_count"), F.sum("revenue").cast("decimal(38,4)").alias("total_revenue")
    )


def salted_revenue_job(
    spark: SparkSession, root: str, n: int = 6, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Total the skewed set in two stages over 6 salts and 6 shuffle partitions.

    Writes two labelled histograms beside the result: input rows per physical partition
    of the skewed set, and partial-sum rows per partition after salting. Returns the
    totals per region and year as written. The salted set is built once (checkpointed to
    the shared folder) and both histograms and the totals read it.
    """
    out = output or job_output(spark, "salted_revenue", root)
    shared_dir(spark)
    with session_conf(
        spark,
        {"spark.sql.shuffle.partitions": str(n), "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        # Copies of a large set are numbered in more tasks than n, which keeps each of them small.
        salted = salted_set(spark, root, n, seed).repartition(n, "l_orderkey", "l_linenumber", "copy_index").checkpoint()
        partials = salting.partial_sum(salted, ["r_name", "order_year"], ["salt"])
        totals = salting.final_sum(partials, ["r_name", "order_year"])
        before = diagnostics.partition_distribution(salted).select(
            F.lit("input rows per partition").alias("histogram"), "partition_id", "row_count"
        )
        after = diagnostics.partition_distribution(partials).select(
            F.lit("partial-sum rows per partition").alias("histogram"), "partition_id", "row_count"
        )
        sinks.write_parquet(before.unionByName(after), f"{out}/histograms")
        return sinks.write_and_read(spark, totals, f"{out}/totals")


def repartition_by_key(spark: SparkSession, root: str, partitions: int = 20) -> DataFrame:
    """The skewed set hash-partitioned on the region name into 20 partitions."""
    rows = skewed_set(spark, root).select("l_orderkey", "l_linenumber", "r_name", "order_year", "revenue")
    return salting.repartition_with_id(rows, partitions, "r_name")


def repartition_by_salted_key(spark: SparkSession, root: str, partitions: int = 20, seed: int = 0) -> DataFrame:
    """The 20-salt skewed set hash-partitioned on the salted key into 20 partitions."""
    rows = salting.with_salted_key(salted_set(spark, root, partitions, seed)).select(
        "l_orderkey", "l_linenumber", "r_name", "salt", "salted_region", "revenue"
    )
    return salting.repartition_with_id(rows, partitions, "salted_region")


def partition_distribution(spark: SparkSession, root: str, partitions: int = 20) -> DataFrame:
    """Rows per partition of the skewed set hash-partitioned on region into 20 partitions."""
    return diagnostics.partition_distribution(repartition_by_key(spark, root, partitions))


def salting_balance_report(
    spark: SparkSession, root: str, partitions: int = 20, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Placement of the skewed set over 20 partitions before and after salting with 20 salts.

    One row per partition id: ``rows_before`` (hash on the region) and ``rows_after`` (hash
    on the salted key). The two-stage revenue totals are written beside the report. The
    salted set is built once (checkpointed to the shared folder); both placements and the
    totals read it.
    """
    out = output or job_output(spark, "salting_balance", root)
    shared_dir(spark)
    salted = salting.with_salted_key(salted_set(spark, root, partitions, seed)).checkpoint()
    before = diagnostics.partition_distribution(salting.repartition_with_id(salted, partitions, "r_name"))
    before = before.withColumnRenamed("row_count", "rows_before")
    after = diagnostics.partition_distribution(salting.repartition_with_id(salted, partitions, "salted_region"))
    after = after.withColumnRenamed("row_count", "rows_after")
    partials = salting.partial_sum(salted, ["r_name", "order_year"], ["salted_region"])
    sinks.write_parquet(salting.final_sum(partials, ["r_name", "order_year"]), f"{out}/totals")
    ids = spark.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    report = ids.join(before, "partition_id", "left").join(after, "partition_id", "left")
    return report.select(
        "partition_id",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
    ).orderBy("partition_id")


def salt_count_search(spark: SparkSession, root: str, partitions: int = 20, seed: int = 0) -> DataFrame:
    """Smallest salt count that brings the largest of ``partitions`` partitions of the
    skewed set within twice the mean, found by trying increasing counts.

    The rows are read once, to count them per region and salt bucket (written to the shared
    folder). Counts are then tried on that small table in widening rounds (1..64, then up to
    256, 1024, ...) until one is balanced or a salt would hold less than a bucket. With fewer
    rows than half the partitions no count can balance, and only the first round is tried.
    Output: one row per count tried, with its largest and mean partition size, ``balanced`` and
    ``chosen`` (the smallest balanced count).
    """
    shared_dir(spark)
    counts = salting.bucket_counts(numbered_set(spark, root), "r_name", seed, SALT_ID).checkpoint()
    total = counts.agg(F.sum("row_count")).first()[0] or 0
    tried: list[tuple] = []
    low, high = 1, 64
    while low <= 1 << SALT_BITS:
        placed = salting.placement_of_buckets(counts, "r_name", range(low, high + 1), partitions)
        for n, largest in placed.groupBy("num_salts").agg(F.max("row_count")).collect():
            tried.append((n, largest, total / partitions, largest * partitions <= 2 * total))
        if any(t[3] for t in tried) or 2 * total < partitions:
            break
        low, high = high + 1, high * 4
    best = min((t[0] for t in tried if t[3]), default=None)
    schema = "num_salts int, max_partition_rows bigint, mean_partition_rows double, balanced boolean, chosen boolean"
    return spark.createDataFrame([(*t, t[0] == best) for t in tried], schema).orderBy("num_salts")


# --- heavy keys -------------------------------------------------------------------------

HOT_KEY_REPORT_SQL = """
WITH c AS (SELECT l_partkey, COUNT(*) AS row_count FROM order_lines GROUP BY l_partkey),
t AS (SELECT SUM(row_count) AS total, COUNT(*) AS n FROM c)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, l_partkey ASC NULLS FIRST) AS INTEGER) AS rank,
       l_partkey, row_count,
       CAST(row_count AS DOUBLE) / total AS share,
       CAST(row_count AS DOUBLE) / (CAST(total AS DOUBLE) / n) AS skew_factor
FROM c, t ORDER BY rank LIMIT 10
"""


def hot_key_report(spark: SparkSession, root: str, column: str = "l_partkey", k: int = 10) -> DataFrame:
    """The 10 most frequent product keys of the order lines, with share and skew factor."""
    lines = read_table(spark, root, ORDER_BOOK.lines)
    return diagnostics.key_frequencies(lines, column, k)


def hot_key_sketch(spark: SparkSession, root: str, column: str = "l_partkey", threshold: float = 0.01) -> DataFrame:
    """Product keys holding at least 1% of order lines, estimated in one pass."""
    lines = read_table(spark, root, ORDER_BOOK.lines)
    return diagnostics.heavy_hitters(lines, column, threshold)


SALTED_REVENUE_BY_PART_SQL = """
SELECT l_partkey, COUNT(*) AS line_count,
       CAST(SUM(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(32,4))) AS DECIMAL(38,4)) AS total_revenue
FROM order_lines GROUP BY l_partkey
"""


PART_LINE_ID = ("l_orderkey", "l_linenumber", "l_suppkey", "l_extendedprice", "l_discount", "l_comment")


def part_partials(
    spark: SparkSession, root: str, n: int = 8, threshold: float = 0.01, seed: int = 0
) -> DataFrame:
    """Stage one of ``salted_revenue_by_part``: lines and revenue per (product, salt)."""
    lines = read_table(spark, root, ORDER_BOOK.lines)
    hot = diagnostics.hot_keys(lines, "l_partkey", threshold)
    measures = {"line_count": F.lit(1).cast("bigint"), "total_revenue": line_revenue()}
    return salting.hot_key_partials(lines, "l_partkey", hot, n, measures, seed, PART_LINE_ID)


def salted_revenue_by_part(
    spark: SparkSession, root: str, n: int = 8, threshold: float = 0.01, seed: int = 0
) -> DataFrame:
    """Lines and revenue per product, with products over 1% of lines salted over ``n`` tasks.

    Hot products are found by the heavy-hitter sketch (at most 1/threshold keys, so the
    flag table is broadcast); only their rows are salted, so other products still reduce
    to one partial row per task.
    """
    partials = part_partials(spark, root, n, threshold, seed)
    totals = partials.groupBy("l_partkey").agg(
        F.sum("line_count").alias("line_count"), F.sum("total_revenue").alias("total_revenue")
    )
    return totals.select(
        "l_partkey", "line_count", F.col("total_revenue").cast("decimal(38,4)").alias("total_revenue")
    )
