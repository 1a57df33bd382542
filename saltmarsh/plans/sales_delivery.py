"""Which daily sales files never came, or came with far fewer lines than usual.

The SQL constant states the same result in plain SQL; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltmarsh.sources.sales_files import read_raw_sales

# Daily files carry their date and the shard that sent them; corrections have other names.
DAILY_FILE = r"^orders_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{3})\.csv\z"
USUAL_DAYS = 28

SALES_DELIVERY_SQL = """
WITH f AS (
  SELECT regexp_extract(source_file, '^orders_(.{10})_([0-9]{3})', 2) AS shard,
         TRY_CAST(regexp_extract(source_file, '^orders_(.{10})_', 1) AS DATE) AS sales_day, COUNT(DISTINCT line_no) AS n
  FROM shop_orders WHERE regexp_full_match(source_file, 'orders_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{3}\\.csv')
  GROUP BY source_file HAVING sales_day IS NOT NULL
),
days AS (
  SELECT shard, CAST(unnest(generate_series(MIN(sales_day), (SELECT MAX(sales_day) FROM f), INTERVAL 1 DAY)) AS DATE) AS sales_day
  FROM f GROUP BY shard
),
u AS (
  SELECT d.shard, d.sales_day, (SELECT n FROM f WHERE f.shard = d.shard AND f.sales_day = d.sales_day) AS n,
         (SELECT median(n) FROM f WHERE f.shard = d.shard AND f.sales_day BETWEEN d.sales_day - 28 AND d.sales_day - 1) AS usual_lines
  FROM days d
)
SELECT shard, sales_day, coalesce(n, 0) AS line_count, CAST(usual_lines AS DOUBLE) AS usual_lines,
       CASE WHEN n IS NULL THEN 'missing' WHEN n < usual_lines / 2 THEN 'short' ELSE 'ok' END AS status
FROM u
"""


def delivery_check(raw: DataFrame) -> DataFrame:
    """One row per shard and calendar day: the lines that came, the usual number and ``status``.

    Days run from a shard's first file to the latest of any shard. Usual is the median of the files of the 28
    days before. A file with less than half of that is ``short``; a day without a file is ``missing``.
    """
    name = F.col("source_file")
    files = raw.where(name.rlike(DAILY_FILE)).groupBy("source_file").agg(F.count_distinct("line_no").alias("lines"))
    files = files.select(
        F.regexp_extract(name, DAILY_FILE, 2).alias("shard"), F.regexp_extract(name, DAILY_FILE, 1).try_cast("date").alias("sales_day"), "lines"
    ).where("sales_day IS NOT NULL")
    shards = files.groupBy("shard").agg(F.min("sales_day").alias("first"))
    latest = files.agg(F.max("sales_day")).scalar()
    days = shards.select("shard", F.explode(F.sequence("first", latest)).alias("sales_day"))
    before = Window.partitionBy("shard").orderBy(F.unix_date("sales_day")).rangeBetween(-USUAL_DAYS, -1)
    rows = days.join(files, ["shard", "sales_day"], "left").withColumn("past", F.array_sort(F.collect_list("lines").over(before)))
    count = F.size("past")
    middle = [F.get("past", F.floor(i / 2).cast("int")) for i in (count - 1, count)]
    rows = rows.withColumn("usual_lines", F.when(count > 0, (middle[0] + middle[1]) / 2))
    status = F.when(F.col("lines").isNull(), "missing").when(F.col("lines") < F.col("usual_lines") / 2, "short").otherwise("ok")
    return rows.select("shard", "sales_day", F.coalesce("lines", F.lit(0)).cast("bigint").alias("line_count"), "usual_lines", status.alias("status"))


def sales_delivery_check(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """Find sales days whose file never came or came with far fewer lines than usual."""
    return delivery_check(raw if raw is not None else read_raw_sales(spark, root))
