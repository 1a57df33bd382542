"""Column expressions shared by the jobs; all are built-in Spark expressions (no UDFs)."""

from saltmarsh.functions.draws import uniform_int, uniform_unit
from saltmarsh.functions.money import MONEY, REVENUE, line_revenue, money

__all__ = [
    "MONEY",
    "REVENUE",
    "line_revenue",
    "money",
    "uniform_int",
    "uniform_unit",
]
