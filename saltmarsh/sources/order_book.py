"""Readers for the order book: TPC-H-shaped Parquet tables under one root folder.

A table ``name`` may be stored either as ``{root}/{name}.parquet`` (a file or folder) or as
a folder ``{root}/{name}``; both layouts are accepted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class OrderBookNames:
    """Table names of the five tables the revenue jobs join, by role."""

    lines: str = "order_lines"
    orders: str = "purchase_orders"
    customers: str = "buyers"
    nations: str = "market_nations"
    regions: str = "market_regions"

    def as_dict(self) -> dict[str, str]:
        return {
            "lines": self.lines,
            "orders": self.orders,
            "customers": self.customers,
            "nations": self.nations,
            "regions": self.regions,
        }


# The project's own order book, and the classic TPC-H names.
ORDER_BOOK = OrderBookNames()
TPCH_NAMES = OrderBookNames("lineitem", "orders", "customer", "nation", "region")

# All eight tables of the order book, in TPC-H order.
ORDER_BOOK_TABLES = (
    "market_regions",
    "market_nations",
    "buyers",
    "products",
    "supply_firms",
    "part_supply",
    "purchase_orders",
    "order_lines",
)


class MissingTableError(FileNotFoundError):
    """Raised when a table exists in neither accepted layout."""


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet table (file or folder) with the schema from its footers."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` from ``{name}.parquet`` or ``{name}/``."""
    root = root.rstrip("/")
    errors = []
    for path in (f"{root}/{name}.parquet", f"{root}/{name}"):
        try:
            return spark.read.parquet(path)
        except AnalysisException as exc:  # path does not exist in this layout
            errors.append(str(exc).splitlines()[0])
    raise MissingTableError(f"table {name!r} not found under {root}: {'; '.join(errors)}")


def load_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Open several tables under one root, keyed by table name."""
    return {name: read_table(spark, root, name) for name in names}


def load_order_book(
    spark: SparkSession, root: str, names: OrderBookNames = ORDER_BOOK
) -> dict[str, DataFrame]:
    """Open the five tables the revenue jobs join, keyed by role (lines, orders, ...)."""
    return {role: read_table(spark, root, table) for role, table in names.as_dict().items()}

