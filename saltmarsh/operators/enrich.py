"""The enriched fact: every order line with its order, buyer, buyer's nation and region.

All joins are inner equi-joins, so a line whose order, buyer, nation or region is missing
(or whose key is NULL) drops out, and repeated rows on either side multiply.

Join order. The lines are the largest table, so they are joined last: orders are first
joined to buyers, nations and regions (one row per order), and that order-level dimension is
then joined to the lines on the order key. The lines are shuffled once, on a key with no hot
value, instead of once per join; the hot buyer only skews the smaller orders-to-buyers
join, where adaptive execution can split it (or, with ``hot_customers``, a salted join
spreads it explicitly). Nations and regions are broadcast after a row
count check. Inner joins are associative over bags, so the rows are the same as joining
left to right from the lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltmarsh.operators.salting import salted_join
from saltmarsh.runtime import bounded_broadcasts, partitions_for

# TPC-H key pairs of the enrichment, in join order from the lines outwards.
LINE_ORDER = ("l_orderkey", "o_orderkey")
ORDER_CUSTOMER = ("o_custkey", "c_custkey")
CUSTOMER_NATION = ("c_nationkey", "n_nationkey")
NATION_REGION = ("n_regionkey", "r_regionkey")


def inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join on differently named keys; both key columns are kept."""
    return left.join(right, left[left_key] == right[right_key], "inner")


def with_order_year(df: DataFrame, date_col: str = "o_orderdate", name: str = "order_year") -> DataFrame:
    """Add the calendar year of ``date_col`` as an int (NULL when the date is NULL)."""
    return df.withColumn(name, F.year(F.col(date_col)).cast("int"))


def year_range(year: int, date_col: str = "o_orderdate") -> Column:
    """Predicate for one calendar year, written as a date range so Parquet can prune on it."""
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    c = F.col(date_col)
    return (c >= F.lit(start)) & (c < F.lit(end))


def order_dimension(
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    broadcast_dims: bool = True,
    hot_customers: DataFrame | None = None,
    salts: int = 8,
) -> DataFrame:
    """One row per order (and matching buyer, nation, region): the order-level side of the fact.

    With ``hot_customers`` (column ``key``: buyer keys that place a large share of orders),
    the orders-to-buyers join is salted so each hot buyer's orders spread over ``salts``
    tasks, without relying on adaptive skew-join splitting.
    """
    if broadcast_dims:
        nations, regions = bounded_broadcasts([nations, regions])
    if hot_customers is None:
        with_buyers = inner_join(orders, customers, *ORDER_CUSTOMER)
    else:
        with_buyers = salted_join(
            orders, customers, *ORDER_CUSTOMER, hot_customers, salts, left_ids=["o_orderkey"]
        )
    return with_buyers.transform(lambda d: inner_join(d, nations, *CUSTOMER_NATION)).transform(
        lambda d: inner_join(d, regions, *NATION_REGION)
    )


def dealt_by_order(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """``tables`` for ``enrich_lineitems``, with many lines dealt by order so that each task gets a limited number.

    Not for tables that are stored by order key: their lines already lie as the join needs them.
    """
    partitions = partitions_for(tables["lines"])
    return dict(tables) if partitions is None else {**tables, "lines": tables["lines"].repartition(partitions, LINE_ORDER[0])}


def enrich_lineitems(
    tables: Mapping[str, DataFrame],
    broadcast_dims: bool = True,
    order_filter: Column | None = None,
    hot_customers: DataFrame | None = None,
    salts: int = 8,
) -> DataFrame:
    """Join lines to orders, buyers, nations and regions and add ``order_year``.

    ``tables`` maps the roles lines, orders, customers, nations and regions to frames.
    ``order_filter`` (on order, buyer, nation or region columns) is applied to the order
    dimension before the lines are joined. Output columns: all columns of the five tables
    in that order, then ``order_year``.
    """
    lines, orders = tables["lines"], tables["orders"]
    customers, nations, regions = tables["customers"], tables["nations"], tables["regions"]
    dim = order_dimension(orders, customers, nations, regions, broadcast_dims, hot_customers, salts)
    if order_filter is not None:
        dim = dim.where(order_filter)
    columns = [
        *lines.columns,
        *orders.columns,
        *customers.columns,
        *nations.columns,
        *regions.columns,
    ]
    fact = inner_join(lines, dim, *LINE_ORDER).select(*columns)
    return with_order_year(fact)

