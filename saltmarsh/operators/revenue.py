"""Discounted revenue and row counts per customer region and order year.

Aggregation plan. Reports that only need totals per (region, year) sum each order's lines
first (grouped by order key, with Spark's map-side partial aggregation), then join those
per-order subtotals to the order dimension and sum again. Sums and counts distribute over
an inner join of bags, so the totals equal summing the fully joined lines, but the join
sees one row per order instead of one per line, and the lines are shuffled once, already
partly reduced. Decimal sums are exact, so regrouping never changes a total.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltmarsh.functions.draws import uniform_int
from saltmarsh.functions.money import line_revenue
from saltmarsh.operators.enrich import LINE_ORDER, inner_join, order_dimension, with_order_year
from saltmarsh.operators.salting import final_sum, partial_sum

GROUP_KEYS = ("r_name", "order_year")


def with_line_revenue(
    df: DataFrame,
    price: str = "l_extendedprice",
    discount: str = "l_discount",
    name: str = "revenue",
) -> DataFrame:
    """Add ``revenue`` = price x (1 - discount) as an exact ``decimal(32,4)``."""
    return df.withColumn(name, line_revenue(price, discount))


def region_year_totals(
    tables: Mapping[str, DataFrame],
    with_count: bool = False,
    with_revenue: bool = True,
    broadcast_dims: bool = True,
) -> DataFrame:
    """Per (r_name, order_year): ``cnt`` (enriched lines) and/or ``total_revenue``.

    Lines are reduced per order key before they meet the order dimension (see module notes).
    """
    lines = tables["lines"]
    aggs = []
    if with_revenue:
        aggs.append(F.sum(line_revenue()).alias("order_revenue"))
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("order_lines"))
    per_order = lines.groupBy(LINE_ORDER[0]).agg(*aggs)
    dim = order_dimension(
        tables["orders"], tables["customers"], tables["nations"], tables["regions"], broadcast_dims
    ).select("o_orderkey", "o_orderdate", "r_name")
    joined = with_order_year(inner_join(per_order, dim, *LINE_ORDER))
    outs = []
    if with_count:
        outs.append(F.sum("order_lines").cast("bigint").alias("cnt"))
    if with_revenue:
        outs.append(F.sum("order_revenue").alias("total_revenue"))
    return joined.groupBy(*GROUP_KEYS).agg(*outs)


def salted_region_year_totals(
    tables: Mapping[str, DataFrame], n: int, seed: int = 0, broadcast_dims: bool = True
) -> DataFrame:
    """Revenue per (r_name, order_year) in two salted stages, from per-order subtotals.

    Each order's lines are summed first (as in ``region_year_totals``); every order gets a
    salt in ``0..n-1`` drawn from its key, which all its lines share. Stage one sums per
    (r_name, order_year, salt), stage two per (r_name, order_year). Exact decimal sums make
    the result equal to the one-stage totals for any salt assignment.
    """
    lines = tables["lines"]
    per_order = lines.groupBy(LINE_ORDER[0]).agg(F.sum(line_revenue()).alias("revenue"))
    dim = order_dimension(
        tables["orders"], tables["customers"], tables["nations"], tables["regions"], broadcast_dims
    ).select("o_orderkey", "o_orderdate", "r_name")
    joined = with_order_year(inner_join(per_order, dim, *LINE_ORDER))
    salted = joined.withColumn("salt", uniform_int(n, seed, "o_orderkey"))
    return final_sum(partial_sum(salted, GROUP_KEYS, ["salt"]), GROUP_KEYS)


def key_distribution(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Enriched line-level rows per (r_name, order_year): ``cnt``, to expose key skew."""
    return region_year_totals(tables, with_count=True, with_revenue=False)


def sort_key_distribution(df: DataFrame) -> DataFrame:
    """Key counts for inspection: region descending, count descending, year ascending (NULL last).

    Adds ``position``, the 1-based place in that order. The input has one row per group,
    so the single ordered window stays small.
    """
    order = [F.col("r_name").desc_nulls_last(), F.col("cnt").desc(), F.col("order_year").asc_nulls_last()]
    ranked = df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", "r_name", "order_year", "cnt").orderBy("position")


def top_groups(
    df: DataFrame,
    k: int = 10,
    measure: str = "total_revenue",
    keys: Sequence[str] = GROUP_KEYS,
) -> DataFrame:
    """The ``k`` groups with the largest non-NULL ``measure``, ranked 1..k.

    Ties are broken by the keys ascending with NULL last. ``orderBy().limit()`` plans as a
    per-partition top-k followed by a merge of at most k rows per partition.
    """
    order = [F.col(measure).desc(), *[F.col(key).asc_nulls_last() for key in keys]]
    top = df.where(F.col(measure).isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *keys, measure).orderBy("rank")

