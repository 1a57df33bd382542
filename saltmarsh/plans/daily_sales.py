"""A table of revenue per sales day and country that later corrections restate."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.operators import sales
from saltmarsh.plans.order_book import job_output
from saltmarsh.plans.sales import VALID_SALES_SQL
from saltmarsh.runtime import scratch_path
from saltmarsh.sources import sinks
from saltmarsh.sources.sales_files import read_raw_sales

DAILY_SALES_SQL = VALID_SALES_SQL + """
, o AS (
  SELECT TRY_CAST(regexp_extract(min(source_file), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS sales_day, COUNT(*) AS versions,
         last(country ORDER BY source_file, line_no) AS country, last(amount ORDER BY source_file, line_no) AS amount
  FROM v GROUP BY order_id
)
SELECT sales_day, country, COUNT(*) AS orders, COUNT(*) FILTER (WHERE versions > 1) AS corrected_orders,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_revenue
FROM o GROUP BY sales_day, country
"""


def daily_sales(typed: DataFrame) -> DataFrame:
    """Per day and country: orders, how many were corrected, and their revenue.

    An order belongs to the day in the name of the first file that has it; its amount and country
    are those of the last. Files may come in any order.
    """
    orders = typed.groupBy("order_id").agg(
        F.min("source_file").alias("first_file"),
        F.max(F.struct("source_file", "line_no", "country", "amount")).alias("last"),
        F.count(F.lit(1)).alias("versions"),
    )
    day = F.regexp_extract("first_file", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")
    return orders.groupBy(day.alias("sales_day"), F.col("last.country").alias("country")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("corrected_orders"),
        F.sum("last.amount").cast("decimal(38,2)").alias("total_revenue"),
    )


def _changed_days(new: DataFrame, old: DataFrame) -> DataFrame:
    """The rows of every day that differs. What a day no longer has gets a row without orders."""
    same = F.col("n.sales_day").eqNullSafe(F.col("o.sales_day")) & (F.col("n.country") == F.col("o.country"))
    gone = old.alias("o").join(new.alias("n"), same, "left_anti")
    zero = [F.lit(0).cast(f.dataType).alias(f.name) for f in new.schema if f.name not in ("sales_day", "country")]
    state = new.unionByName(gone.select("sales_day", "country", *zero))
    days = state.subtract(old).select("sales_day").distinct()
    return state.alias("s").join(days.alias("d"), F.col("s.sales_day").eqNullSafe(F.col("d.sales_day")), "left_semi")


def daily_sales_table(
    spark: SparkSession, root: str, output: str | None = None, raw: DataFrame | None = None
) -> DataFrame:
    """Bring the table of revenue per day and country up to date with all sales files.

    The table is stored by day, and only days whose figures changed are written again.
    """
    out = output or job_output(spark, "daily_sales", root)
    typed = sales.typed_orders(raw if raw is not None else read_raw_sales(spark, root))
    new = sinks.write_and_read(spark, daily_sales(typed), scratch_path(spark, "daily-sales"))
    try:
        old = spark.read.schema(new.schema).parquet(out).select(*new.columns)
    except AnalysisException:  # the first run
        old = new.limit(0)
    changed = sinks.write_and_read(spark, _changed_days(new, old), scratch_path(spark, "changed-days"))
    writer = changed.repartition("sales_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("sales_day").parquet(out)
    return spark.read.schema(new.schema).parquet(out).select(*new.columns).where("orders > 0")
