"""Generator jobs: TPC-H-shaped tables and sales CSV files, sized from an existing data set.

Both jobs size their output from the tables under ``root`` (orders for TPC-H, raw sales
rows for sales), so a larger input makes a proportionally larger generated set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.plans.order_book import job_output
from saltmarsh.sources import generate, sinks
from saltmarsh.sources.order_book import ORDER_BOOK, read_table


def scale_of(spark: SparkSession, root: str) -> float:
    """The TPC-H scale factor matching the number of orders under ``root``."""
    orders = read_table(spark, root, ORDER_BOOK.orders).count()
    return max(orders / generate.ORDERS, 1e-6)


def generate_tpch(spark: SparkSession, root: str, output: str | None = None, scale: float | None = None) -> DataFrame:
    """Generate the eight TPC-H tables (at the scale of ``root``'s orders unless given) and
    write each to its own Parquet folder; returns ``table_name``, ``row_count``, ``scale``."""
    sf = scale if scale is not None else scale_of(spark, root)
    out = output or job_output(spark, "tpch", root)
    written = generate.write_tpch(spark, sf, out)
    return written.withColumn("scale", F.lit(sf))


def generate_sales(spark: SparkSession, root: str, output: str | None = None, rows: int | None = None) -> DataFrame:
    """Generate as many sales rows as ``root`` holds, write them as CSV with a header
    (replacing earlier output) and read them back with inferred types."""
    n = rows if rows is not None else read_table(spark, root, "shop_orders").count()
    out = output or job_output(spark, "sales_csv", root)
    sinks.write_csv(generate.generate_sales(spark, n), out)
    return sinks.csv_scan(spark, out)
