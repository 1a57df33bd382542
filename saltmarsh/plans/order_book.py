"""Order-book jobs: enrichment, revenue by region and year, and table checks.

Every job takes a Spark session and the root folder of the order book (the tables
``order_lines``, ``purchase_orders``, ``buyers``, ``market_nations``, ``market_regions``
and, for exports, ``products``, ``supply_firms`` and ``part_supply``) and returns a DataFrame.
Jobs that write take an optional output folder; by default they write under the session's
shared folder (see ``saltmarsh.runtime``).

The SQL constants state the same results in plain SQL over the tables; the test suite
runs them on DuckDB and compares.
"""

from __future__ import annotations

import hashlib
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.operators import diagnostics, enrich, revenue
from saltmarsh.runtime import DEFAULT_BROADCAST_ROWS, output_path, rows_within
from saltmarsh.sources import sinks
from saltmarsh.sources.order_book import (
    ORDER_BOOK,
    ORDER_BOOK_TABLES,
    MissingTableError,
    load_order_book,
    load_tables,
    read_table,
)

log = logging.getLogger(__name__)

# Columns each revenue job needs, per table, in report order.
REQUIRED_COLUMNS = {
    "order_lines": ("l_orderkey", "l_extendedprice", "l_discount"),
    "purchase_orders": ("o_orderkey", "o_custkey", "o_orderdate"),
    "buyers": ("c_custkey", "c_nationkey"),
    "market_nations": ("n_nationkey", "n_regionkey"),
    "market_regions": ("r_regionkey", "r_name"),
}


def _root_tag(root: str) -> str:
    """Stable tag of an input root: its folder name and a short hash of the full path, so
    outputs of different inputs never mix (for example ``sf0.1-3f2a9c01d4``)."""
    path = root.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9._-]", "_", path.rsplit("/", 1)[-1]) or "root"
    return f"{name}-{hashlib.sha1(path.encode()).hexdigest()[:10]}"


def job_output(spark: SparkSession, job: str, root: str) -> str:
    """Default output folder of ``job`` run over ``root``."""
    return output_path(spark, job, _root_tag(root))


# --- enrichment -------------------------------------------------------------------------

ENRICHED_LINES_SQL = """
WITH fact AS (
  SELECT order_lines.*, purchase_orders.*, buyers.*, market_nations.*, market_regions.*,
         CAST(year(o_orderdate) AS INTEGER) AS order_year
  FROM order_lines
  JOIN purchase_orders ON l_orderkey = o_orderkey
  JOIN buyers ON o_custkey = c_custkey
  JOIN market_nations ON c_nationkey = n_nationkey
  JOIN market_regions ON n_regionkey = r_regionkey
)
"""

ENRICHED_FACT_SQL = ENRICHED_LINES_SQL + "SELECT * FROM fact"


def enrich_lineitems(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with its order, buyer, buyer's nation and region, plus ``order_year``."""
    return enrich.enrich_lineitems(load_order_book(spark, root), broadcast_dims=False)


def _with_broadcast_dimensions(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``tables`` with nations and regions marked for broadcast; an error if either is too large."""
    roles = ("nations", "regions")
    if not all(rows_within([tables[r] for r in roles], DEFAULT_BROADCAST_ROWS)):
        raise ValueError(f"nations or regions have more than {DEFAULT_BROADCAST_ROWS} rows, too many to broadcast")
    return tables | {r: F.broadcast(tables[r]) for r in roles}


def enrich_lineitems_broadcast(spark: SparkSession, root: str) -> DataFrame:
    """The enriched fact with nations and regions, at most 100,000 rows each, broadcast to every task."""
    return enrich.enrich_lineitems(_with_broadcast_dimensions(load_order_book(spark, root)), broadcast_dims=False)


def salted_enrich_lineitems(
    spark: SparkSession, root: str, threshold: float = 0.01, salts: int = 8
) -> DataFrame:
    """The enriched fact with the orders-to-buyers join salted for hot buyers.

    Buyers placing at least ``threshold`` of all orders are found in one pass with the
    heavy-hitter sketch (so at most 1/threshold keys, broadcast to flag rows); their
    orders are spread over ``salts`` join tasks. Same rows as ``enrich_lineitems``.
    """
    tables = load_order_book(spark, root)
    hot = diagnostics.hot_keys(tables["orders"], "o_custkey", threshold).withColumnRenamed("o_custkey", "key")
    return enrich.enrich_lineitems(tables, broadcast_dims=True, hot_customers=hot, salts=salts)


ORDERS_WITH_YEAR_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, CAST(year(o_orderdate) AS INTEGER) AS order_year
FROM purchase_orders
"""


def orders_with_year(spark: SparkSession, root: str) -> DataFrame:
    """Each order row with the calendar year of its order date."""
    orders = read_table(spark, root, ORDER_BOOK.orders)
    return enrich.with_order_year(orders).select("o_orderkey", "o_custkey", "o_orderdate", "order_year")


LINE_REVENUE_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice, l_discount,
       CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(32,4)) AS revenue
FROM order_lines
"""


def line_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Each order line with its discounted revenue (exact, no tax, no rounding)."""
    lines = read_table(spark, root, ORDER_BOOK.lines)
    return revenue.with_line_revenue(lines).select(
        "l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "revenue"
    )


ORDERS_BUYERS_JOIN_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, c_custkey, c_name, c_nationkey
FROM purchase_orders JOIN buyers ON o_custkey = c_custkey
"""


def orders_buyers_join(spark: SparkSession, root: str) -> DataFrame:
    """Orders inner-joined to buyers on differently named keys; both keys kept."""
    orders = read_table(spark, root, ORDER_BOOK.orders)
    buyers = read_table(spark, root, ORDER_BOOK.customers)
    return enrich.inner_join(orders, buyers, "o_custkey", "c_custkey").select(
        "o_orderkey", "o_custkey", "o_orderdate", "c_custkey", "c_name", "c_nationkey"
    )


FILTER_YEAR_SQL = ENRICHED_LINES_SQL + """
SELECT l_orderkey, l_linenumber, o_orderdate, r_name, order_year, l_extendedprice, l_discount
FROM fact WHERE o_orderdate >= DATE '1996-01-01' AND o_orderdate < DATE '1997-01-01'
"""


def lines_of_year(spark: SparkSession, root: str, year: int = 1996) -> DataFrame:
    """Enriched lines of orders placed in ``year`` (a date range, pruned at the order scan)."""
    tables = enrich.dealt_by_order(load_order_book(spark, root))
    return enrich.enrich_lineitems(tables, order_filter=enrich.year_range(year))


def filter_year(spark: SparkSession, root: str, year: int = 1996) -> DataFrame:
    """Enriched lines of 1996 orders, with their dates, regions and prices."""
    return lines_of_year(spark, root, year).select(
        "l_orderkey", "l_linenumber", "o_orderdate", "r_name", "order_year", "l_extendedprice", "l_discount"
    )


# --- revenue ----------------------------------------------------------------------------

REVENUE_BY_REGION_YEAR_SQL = ENRICHED_LINES_SQL + """
SELECT r_name, order_year,
       CAST(SUM(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(32,4))) AS DECIMAL(38,4)) AS total_revenue
FROM fact GROUP BY r_name, order_year
"""


def revenue_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    """Discounted revenue per customer region and order year (NULL year its own group)."""
    return revenue.region_year_totals(load_order_book(spark, root)).select(
        "r_name", "order_year", "total_revenue"
    )


def region_revenue_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Read the five tables, broadcast nations and regions, total revenue per region and
    year, write it as Parquet (replacing earlier output) and return the written table."""
    out = output or job_output(spark, "region_revenue", root)
    totals = revenue.region_year_totals(_with_broadcast_dimensions(load_order_book(spark, root)), broadcast_dims=False)
    return sinks.write_and_read(spark, totals.select("r_name", "order_year", "total_revenue"), out)


BASE_REVENUE_JOB_SQL = ENRICHED_LINES_SQL + """
SELECT r_name, order_year, COUNT(*) AS cnt,
       CAST(SUM(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(32,4))) AS DECIMAL(38,4)) AS total_revenue
FROM fact GROUP BY r_name, order_year
"""


def base_revenue_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Revenue and line-level row count per region and year, after profiling the inputs.

    The profile (row count and schema of each input table) is written beside the result.
    """
    out = output or job_output(spark, "base_revenue", root)
    tables = load_order_book(spark, root)
    named = {ORDER_BOOK.as_dict()[role]: df for role, df in tables.items()}
    profile = sinks.write_and_read(spark, diagnostics.profile_tables(spark, named), f"{out}/profile")
    for row in profile.groupBy("table_name").agg(F.max("row_count").alias("rows")).collect():
        log.info("input table %s: %s rows", row["table_name"], row["rows"])
    return revenue.region_year_totals(tables, with_count=True).select("r_name", "order_year", "cnt", "total_revenue")


TOP_REGION_YEARS_SQL = """
WITH totals AS (""" + REVENUE_BY_REGION_YEAR_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, r_name ASC NULLS LAST, order_year ASC NULLS LAST) AS INTEGER) AS rank,
       r_name, order_year, total_revenue
FROM totals WHERE total_revenue IS NOT NULL
ORDER BY rank LIMIT 10
"""


def top_region_years(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` region-year groups with the highest revenue, ranked."""
    return revenue.top_groups(revenue_by_region_year(spark, root), k)


KEY_DISTRIBUTION_SQL = ENRICHED_LINES_SQL + """
SELECT r_name, order_year, COUNT(*) AS cnt FROM fact GROUP BY r_name, order_year
"""


def key_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Enriched line-level rows per region and order year."""
    return revenue.key_distribution(load_order_book(spark, root)).select("r_name", "order_year", "cnt")


KEY_DISTRIBUTION_SORTED_SQL = """
WITH k AS (""" + KEY_DISTRIBUTION_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY r_name DESC NULLS LAST, cnt DESC, order_year ASC NULLS LAST) AS INTEGER) AS position,
       r_name, order_year, cnt
FROM k ORDER BY position
"""


def key_distribution_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Key counts ordered by region descending, then count descending, with positions."""
    return revenue.sort_key_distribution(key_distribution(spark, root))


# --- checks and profiles ----------------------------------------------------------------

JOIN_LOSS_REPORT_SQL = """
WITH s AS (
  SELECT 1 AS step, 'lineitems' AS step_name, (SELECT COUNT(*) FROM order_lines) AS rows_out
  UNION ALL SELECT 2, 'orders', (SELECT COUNT(*) FROM order_lines JOIN purchase_orders ON l_orderkey = o_orderkey)
  UNION ALL SELECT 3, 'buyers', (SELECT COUNT(*) FROM order_lines JOIN purchase_orders ON l_orderkey = o_orderkey
                                 JOIN buyers ON o_custkey = c_custkey)
  UNION ALL SELECT 4, 'nations', (SELECT COUNT(*) FROM order_lines JOIN purchase_orders ON l_orderkey = o_orderkey
                                 JOIN buyers ON o_custkey = c_custkey JOIN market_nations ON c_nationkey = n_nationkey)
  UNION ALL SELECT 5, 'regions', (SELECT COUNT(*) FROM order_lines JOIN purchase_orders ON l_orderkey = o_orderkey
                                 JOIN buyers ON o_custkey = c_custkey JOIN market_nations ON c_nationkey = n_nationkey
                                 JOIN market_regions ON n_regionkey = r_regionkey)
)
SELECT CAST(step AS INTEGER) AS step, step_name, CAST(rows_out AS BIGINT) AS rows_out,
       CAST(COALESCE(LAG(rows_out) OVER (ORDER BY step) - rows_out, 0) AS BIGINT) AS rows_lost
FROM s ORDER BY step
"""


def join_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows after each join step of the enrichment and rows lost at that step."""
    out = diagnostics.weighted_join_loss(load_order_book(spark, root))
    return out.select(F.col("step").cast("int"), "step_name", "rows_out", "rows_lost")


class OrderBookCheckError(ValueError):
    """Raised when an order-book table or a required column is missing."""


def order_book_check(spark: SparkSession, root: str, fail: bool = True) -> DataFrame:
    """Per table: row count, missing required columns and rows with a NULL key column.

    With ``fail`` (the default) a missing table or column raises ``OrderBookCheckError``
    before any data is read; otherwise missing tables report a NULL row count.
    """
    problems = []
    parts = []
    for table, required in REQUIRED_COLUMNS.items():
        try:
            df = read_table(spark, root, table)
        except MissingTableError:
            problems.append(f"table {table} is missing")
            parts.append(
                spark.range(1).select(
                    F.lit(table).alias("table_name"),
                    F.lit(None).cast("bigint").alias("row_count"),
                    F.lit(",".join(required)).alias("missing_columns"),
                    F.lit(None).cast("bigint").alias("null_keys"),
                )
            )
            continue
        missing = [c for c in required if c not in df.columns]
        if missing:
            problems.append(f"{table} lacks {', '.join(missing)}")
        keys = [c for c in required if c.endswith("key") and c in df.columns]
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(any_null, 1)).alias("null_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                "row_count",
                F.lit(",".join(missing)).alias("missing_columns"),
                "null_keys",
            )
        )
    if problems and fail:
        raise OrderBookCheckError("; ".join(problems))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profile_sql() -> str:
    parts = []
    for table in REQUIRED_COLUMNS:
        parts.append(
            f"""SELECT '{table}' AS table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position,
       c.data_type, (SELECT COUNT(*) FROM {table}) AS row_count
FROM information_schema.columns c WHERE c.table_name = '{table}'"""
        )
    return "\nUNION ALL\n".join(parts)


# Column names, positions and row counts per table (DuckDB type names differ from Spark's,
# so the test compares data_type separately).
PROFILE_TABLES_SQL = _profile_sql()


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per (table, column) of the five revenue tables: position, type and row count."""
    tables = load_tables(spark, root, REQUIRED_COLUMNS)
    return diagnostics.profile_tables(spark, tables)


def export_tables(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write all eight order-book tables to their own Parquet folders under one root folder.

    Returns ``table_name``, ``row_count`` as read back from the written folders.
    """
    out = output or job_output(spark, "export", root)
    tables = load_tables(spark, root, ORDER_BOOK_TABLES)
    return sinks.export_tables(spark, tables, out)


EXPORT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in ORDER_BOOK_TABLES
)

