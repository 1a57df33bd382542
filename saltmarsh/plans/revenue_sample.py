"""Revenue per region from a small sample of order lines, with error bounds.

Each line draws a priority: its revenue, sign ignored, over a uniform number. The sample is the lines
of highest priority, and the next priority after them is the threshold. A sampled line stands for the
larger of its own revenue and the threshold, which makes every region's sum unbiased. The sample of
two joined parts is the top of both samples, so parts can be sampled apart and merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltmarsh.functions.draws import uniform_unit
from saltmarsh.functions.money import line_revenue
from saltmarsh.operators.enrich import dealt_by_order, enrich_lineitems
from saltmarsh.plans.order_book import job_output
from saltmarsh.sources import sinks
from saltmarsh.sources.order_book import load_order_book

SAMPLE_LINES = 10_000
# Bounds lie this many standard errors from the estimate: 98.8% of a normal distribution.
BOUND_ERRORS = 2.5
LINE = ("r_name", "l_orderkey", "l_linenumber", "revenue")


def with_priority(lines: DataFrame, seed: int = 0) -> DataFrame:
    """Lines ``r_name, l_orderkey, l_linenumber, revenue`` with the ``copy`` and ``priority`` of each.

    Equal lines are numbered, so each draws for itself. Lines without revenue are left out.
    """
    counted = lines.where("revenue != 0").groupBy(*LINE).agg(F.count(F.lit(1)).alias("copies"))
    rows = counted.select(*LINE, F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy"))
    return rows.withColumn("priority", F.abs("revenue").cast("double") / (1 - uniform_unit(seed, *LINE, "copy")))


def top_priorities(rows: DataFrame, size: int = SAMPLE_LINES) -> DataFrame:
    """The ``size`` rows of highest priority and the one after them, which holds the threshold.

    ``rows`` are lines with priorities, or the union of earlier samples of at least this size. Rows are first
    counted by the power of two of their priority; only the classes that the sample needs are sorted.
    """
    level = F.floor(F.log2("priority"))
    levels = rows.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("rows"))
    above = F.sum("rows").over(Window.orderBy(F.desc("level")))
    lowest = levels.withColumn("above", above).where(F.col("above") > size).agg(F.max("level"))
    needed = rows.where(level >= F.coalesce(lowest.scalar(), level))
    return needed.orderBy(F.desc("priority"), *LINE, "copy").limit(size + 1)


def region_estimates(sample: DataFrame, size: int = SAMPLE_LINES) -> DataFrame:
    """Per region in a sample: its lines, the estimated revenue and the bounds ``low`` and ``high``.

    With all lines in the sample, the threshold is 0 and all three are the exact total.
    """
    place = F.row_number().over(Window.orderBy(F.desc("priority"), *LINE, "copy"))
    placed = sample.withColumn("place", place)
    threshold = placed.agg(F.coalesce(F.max(F.when(F.col("place") > size, F.col("priority"))), F.lit(0.0)))
    rows = placed.where(F.col("place") <= size).withColumn("threshold", threshold.scalar())
    raised = F.abs("revenue").cast("double") < F.col("threshold")
    sums = rows.groupBy("r_name", "threshold").agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        F.coalesce(F.sum(F.when(~raised, F.col("revenue"))), F.lit(0)).cast("double").alias("own"),
        F.coalesce(F.sum(F.when(raised, F.signum("revenue"))), F.lit(0.0)).alias("signs"),
        F.count_if(raised).alias("raised"),
        F.coalesce(F.sum(F.when(raised, F.abs("revenue"))), F.lit(0)).cast("double").alias("below"),
    )
    estimate = F.col("own") + F.col("signs") * F.col("threshold")
    variance = F.col("threshold") * (F.col("raised") * F.col("threshold") - F.col("below"))
    error = BOUND_ERRORS * F.sqrt(F.greatest(variance, F.lit(0.0)))
    return sums.select(
        "r_name", "sampled_lines", estimate.alias("estimated_revenue"), (estimate - error).alias("low"), (estimate + error).alias("high")
    )


def revenue_sample(spark: SparkSession, root: str, output: str | None = None, seed: int = 0) -> DataFrame:
    """Estimate each customer region's revenue from 10,000 stored order lines, drawn by their revenue."""
    out = output or job_output(spark, "revenue_sample", root)
    lines = enrich_lineitems(dealt_by_order(load_order_book(spark, root))).withColumn("revenue", line_revenue()).select(*LINE)
    return region_estimates(sinks.write_and_read(spark, top_priorities(with_priority(lines, seed)), out))
