"""Distinct buyers of any span of days, from one small stored summary a day.

A day's buyers are kept as a sketch of fixed size. Sketches can be merged, and merging a day twice
changes nothing. So a span is covered by two stretches of a power of two in length, which may overlap,
and the stretches double from one to the next: a year takes ten merges a day instead of 365.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltmarsh.plans.order_book import job_output
from saltmarsh.sources import sinks
from saltmarsh.sources.order_book import read_table

# A sketch of 2^14 registers is off by 0.8% on average, and holds 16 kB at most.
SKETCH_BITS = 14
SPANS = {"buyers_1_day": 1, "buyers_7_days": 7, "buyers_30_days": 30, "buyers_365_days": 365}


def daily_buyers(orders: DataFrame, day: str = "o_orderdate", buyer: str = "o_custkey") -> DataFrame:
    """One sketch of the buyers of each day with orders: ``order_day, buyers``. NULL days are left out."""
    dated = orders.where(F.col(day).isNotNull()).groupBy(F.col(day).cast("date").alias("order_day"))
    return dated.agg(F.hll_sketch_agg(F.col(buyer), SKETCH_BITS).alias("buyers"))


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def buyers_in_spans(daily: DataFrame, spans: Mapping[str, int] = SPANS) -> DataFrame:
    """For each stored day, about how many buyers the spans that end with it had.

    ``spans`` maps a column's name to a number of calendar days. Only the stored days are read: one
    row a day, so one task can pass over them in order.
    """
    ends = daily.agg(F.min("order_day").alias("first"), F.max("order_day").alias("last")).where("first IS NOT NULL")
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("order_day"))
    rows = calendar.join(daily, "order_day", "left").withColumnRenamed("buyers", "stretch_0")
    days = Window.orderBy("order_day")
    for level in range(1, max(spans.values()).bit_length()):
        before = F.col(f"stretch_{level - 1}")
        rows = rows.withColumn(f"stretch_{level}", _merged(before, F.lag(before, 1 << (level - 1)).over(days)))
    found = []
    for name, length in spans.items():
        level = length.bit_length() - 1
        stretch, rest = F.col(f"stretch_{level}"), length - (1 << level)
        whole = _merged(stretch, F.lag(stretch, rest).over(days)) if rest else stretch
        found.append(F.hll_sketch_estimate(whole).alias(name))
    return rows.select("order_day", F.col("stretch_0").isNotNull().alias("stored"), *found).where("stored").drop("stored")


def active_buyers_by_day(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct buyers of the last day, week, month and year for every day with orders.

    The sketches are stored first; ``buyers_in_spans`` answers other spans from the same table. Counts
    are estimates; those of a few thousand buyers are all but exact.
    """
    out = output or job_output(spark, "daily_buyers", root)
    return buyers_in_spans(sinks.write_and_read(spark, daily_buyers(read_table(spark, root, "purchase_orders")), out))
