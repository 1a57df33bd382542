"""Exact money arithmetic.

Prices and discounts are multiplied and summed as decimals so totals do not depend on row
order or on how rows are split into tasks (double sums do).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Storage type of money columns in the order book.
MONEY = DecimalType(15, 2)
# decimal(15,2) x decimal(16,2): the exact type of price x (1 - discount).
REVENUE = DecimalType(32, 4)


def money(col: str | Column, dtype: DecimalType = MONEY) -> Column:
    """Cast a money column to ``dtype``; a no-op when it already has that type."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(dtype)


def line_revenue(
    price: str | Column = "l_extendedprice",
    discount: str | Column = "l_discount",
    dtype: DecimalType = MONEY,
) -> Column:
    """Discounted revenue of an order line: price x (1 - discount), exact, no tax or rounding.

    NULL when either input is NULL.
    """
    return (money(price, dtype) * (F.lit(1) - money(discount, dtype))).cast(REVENUE)
