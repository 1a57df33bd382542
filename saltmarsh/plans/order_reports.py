"""Reports over the whole order book: products, suppliers, order totals and table previews.

Each takes a Spark session and the root folder of the order book. The SQL constants state the
same results in plain SQL; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltmarsh.functions.money import line_revenue
from saltmarsh.operators import diagnostics, enrich, salting, skew
from saltmarsh.runtime import scratch_path
from saltmarsh.sources import sinks
from saltmarsh.sources.order_book import ORDER_BOOK, load_tables, read_table

LINES_WITH_PRODUCTS_SQL = "SELECT * FROM order_lines JOIN products ON l_partkey = p_partkey"


def _bag_digest(pairs: DataFrame) -> tuple:
    """Row count and a sum of hashes of ``line, product``: equal for equal bags of pairs, whatever their order."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("line", "product").cast("decimal(38,0)"))).first())


def salted_join_by_part(spark: SparkSession, root: str, threshold: float = 0.01, salts: int = 8) -> DataFrame:
    """Every order line with its product, the lines of hot products spread over ``salts`` tasks.

    A product is hot when it holds at least ``threshold`` of all lines. Only hot products' lines
    are salted and only their product rows repeated. The rows are written once and compared with those
    of the plain join, and a difference raises ``RuntimeError``. The plain join pairs the hashes of the
    rows, so whole lines move between tasks only once.
    """
    lines, products = read_table(spark, root, ORDER_BOOK.lines), read_table(spark, root, "products")
    hot = diagnostics.hot_keys(lines, "l_partkey", threshold).withColumnRenamed("l_partkey", "key")
    joined = salting.salted_join(lines, products, "l_partkey", "p_partkey", hot, salts)
    joined = sinks.write_and_read(spark, joined, scratch_path(spark, "lines-with-products"))
    found = joined.select(F.xxhash64(*lines.columns).alias("line"), F.xxhash64(*products.columns).alias("product"))
    hashed = lines.select("l_partkey", F.xxhash64(*lines.columns).alias("line")), products.select("p_partkey", F.xxhash64(*products.columns).alias("product"))
    if _bag_digest(found) != _bag_digest(enrich.inner_join(*hashed, "l_partkey", "p_partkey")):
        raise RuntimeError("the salted join and the plain join differ")
    return joined


SUPPLIER_PROFIT_SQL = """
SELECT n_name, CAST(year(o_orderdate) AS INTEGER) AS order_year, COUNT(*) AS line_count,
       CAST(SUM(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(32,4)) - CAST(ps_supplycost * l_quantity AS DECIMAL(32,4)))
            AS DECIMAL(38,4)) AS total_profit
FROM order_lines
JOIN purchase_orders ON l_orderkey = o_orderkey
JOIN part_supply ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
JOIN supply_firms ON l_suppkey = s_suppkey
JOIN market_nations ON s_nationkey = n_nationkey
GROUP BY n_name, order_year
"""


def supplier_profit_by_nation_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue less the cost of supply, per supplier nation and order year.

    Lines are first totalled per product, supplier and year, as the cost depends on those alone:
    a hot product then joins its suppliers with a handful of rows.
    """
    t = load_tables(spark, root, ("purchase_orders", "order_lines", "part_supply", "supply_firms", "market_nations"))
    orders = enrich.with_order_year(t["purchase_orders"]).select("o_orderkey", "order_year")
    lines = enrich.inner_join(t["order_lines"], orders, "l_orderkey", "o_orderkey")
    priced = line_revenue().isNotNull() & F.col("l_quantity").isNotNull()
    supplied = lines.groupBy("l_partkey", "l_suppkey", "order_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(priced, line_revenue())).alias("revenue"),
        F.sum(F.when(priced, F.col("l_quantity"))).alias("quantity"),
    )
    costs = t["part_supply"].select("ps_partkey", "ps_suppkey", "ps_supplycost")
    same = (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey"))
    firms = enrich.inner_join(t["supply_firms"], t["market_nations"], "s_nationkey", "n_nationkey").select("s_suppkey", "n_name")
    joined = enrich.inner_join(supplied.join(costs, same), firms, "l_suppkey", "s_suppkey")
    profit = F.col("revenue") - (F.col("ps_supplycost") * F.col("quantity")).cast("decimal(38,4)")
    return joined.groupBy("n_name", "order_year").agg(
        F.sum("lines").alias("line_count"), F.sum(profit).cast("decimal(38,4)").alias("total_profit")
    )


ORDER_TOTAL_CHECK_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines), o AS (SELECT DISTINCT * FROM purchase_orders),
t AS (
  SELECT o_orderkey, o_totalprice, COUNT(l_orderkey) AS line_count,
         COUNT(l_orderkey) FILTER (WHERE l_extendedprice IS NULL OR l_discount IS NULL) AS unpriced_lines,
         CAST(COALESCE(SUM(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(20,4)) * CAST(1 + l_tax AS DECIMAL(5,2))), 0)
              AS DECIMAL(38,6)) AS lines_total
  FROM o LEFT JOIN l ON l_orderkey = o_orderkey GROUP BY o_orderkey, o_totalprice
)
SELECT *, CAST(o_totalprice - lines_total AS DECIMAL(38,6)) AS difference FROM t WHERE abs(o_totalprice - lines_total) > 0.01
"""


def order_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stated total is more than 0.01 off the summed worth of their lines, tax included.

    Exact copies of a row count once. Both tables are dealt out by order key once, which then
    serves the removal of copies, the totals and the join.
    """
    lines = read_table(spark, root, ORDER_BOOK.lines).repartition("l_orderkey").distinct()
    orders = read_table(spark, root, ORDER_BOOK.orders).repartition("o_orderkey").distinct()
    worth = line_revenue() * (1 + F.col("l_tax"))
    totals = lines.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("l_extendedprice").isNull() | F.col("l_discount").isNull()).alias("unpriced"),
        F.sum(worth.cast("decimal(38,6)")).alias("worth"),
    )
    nothing = F.lit(0)
    checked = orders.join(totals, F.col("l_orderkey") == F.col("o_orderkey"), "left").select(
        "o_orderkey",
        "o_totalprice",
        F.coalesce("lines", nothing).cast("bigint").alias("line_count"),
        F.coalesce("unpriced", nothing).cast("bigint").alias("unpriced_lines"),
        F.coalesce("worth", nothing).cast("decimal(38,6)").alias("lines_total"),
    )
    difference = (F.col("o_totalprice") - F.col("lines_total")).cast("decimal(38,6)")
    return checked.withColumn("difference", difference).where(F.abs("difference") > F.lit("0.01").cast("decimal(3,2)"))


SUPPLIERS_HOLDING_UP_ORDERS_SQL = """
WITH s AS (
  SELECT l_orderkey, l_suppkey, bool_or(COALESCE(l_receiptdate > l_commitdate, false)) AS late
  FROM order_lines WHERE l_orderkey IN (SELECT o_orderkey FROM purchase_orders WHERE o_orderstatus = 'F')
  GROUP BY l_orderkey, l_suppkey
),
h AS (
  SELECT l_orderkey, max(l_suppkey) FILTER (WHERE late) AS suppkey FROM s
  GROUP BY l_orderkey HAVING COUNT(*) > 1 AND COUNT(*) FILTER (WHERE late) = 1
)
SELECT s_suppkey, s_name, s_nationkey, COUNT(*) AS orders_held_up
FROM h JOIN (SELECT DISTINCT * FROM supply_firms) ON suppkey = s_suppkey GROUP BY ALL
"""


def suppliers_holding_up_orders(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers that alone delivered late in finished orders with several suppliers, and how often."""
    t = load_tables(spark, root, ("order_lines", "purchase_orders", "supply_firms"))
    finished = t["purchase_orders"].where("o_orderstatus = 'F'")
    lines = t["order_lines"].join(finished, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
    late = F.coalesce(F.col("l_receiptdate") > F.col("l_commitdate"), F.lit(False))
    suppliers = lines.groupBy("l_orderkey", "l_suppkey").agg(F.max(late).alias("late"))
    orders = suppliers.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.count_if("late").alias("late"),
        F.max(F.when(F.col("late"), F.col("l_suppkey"))).alias("held_by"),
    )
    held = orders.where("suppliers > 1 AND late = 1").groupBy("held_by").agg(F.count(F.lit(1)).alias("orders_held_up"))
    firms = t["supply_firms"].distinct()
    return enrich.inner_join(firms, held, "s_suppkey", "held_by").select("s_suppkey", "s_name", "s_nationkey", "orders_held_up")


def table_previews(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` rows met in each of the five tables of the revenue jobs, as JSON."""
    shown = []
    for name in ORDER_BOOK.as_dict().values():
        first = read_table(spark, root, name).limit(rows)
        text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
        number = F.row_number().over(Window.orderBy("row_json")).alias("row_no")
        shown.append(first.select(text).select(F.lit(name).alias("table_name"), number, "row_json"))
    return skew.union_all(*shown)
