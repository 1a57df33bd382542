"""Plan properties: pruning and pushdown at the scans, one shuffle of the lines, no cross joins."""

import inspect
import re

import pytest

from tests.helpers import plan_text

from saltmarsh.__main__ import jobs
from saltmarsh.plans import order_book, skew


def physical(df) -> str:
    return plan_text(df)


@pytest.fixture()
def no_auto_broadcast(spark):
    """Plans as for tables too large to broadcast, with scan details printed in full."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def scan_of(plan: str, table: str) -> str:
    return next(line for line in plan.splitlines() if "FileScan" in line and f"/{table}." in line)


def test_revenue_reads_only_needed_columns(spark, sf001, no_auto_broadcast):
    plan = physical(order_book.revenue_by_region_year(spark, sf001))
    assert re.search(r"FileScan parquet \[l_orderkey#\d+L,l_extendedprice#\d+,l_discount#\d+\]", plan)
    assert "ReadSchema: struct<o_orderkey:bigint,o_custkey:bigint,o_orderdate:date>" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_lines_are_shuffled_once_and_the_year_filter_reaches_the_scan(spark, sf001, no_auto_broadcast):
    plan = physical(order_book.filter_year(spark, sf001))
    assert plan.count("Exchange hashpartitioning(l_orderkey") == 1
    orders = scan_of(plan, "purchase_orders")
    assert "GreaterThanOrEqual(o_orderdate,1996-01-01)" in orders and "LessThan(o_orderdate,1997-01-01)" in orders


def test_dimensions_broadcast_only_in_the_broadcast_variant(spark, sf001, no_auto_broadcast):
    assert physical(order_book.enrich_lineitems_broadcast(spark, sf001)).count("BroadcastHashJoin") == 2
    assert physical(order_book.enrich_lineitems(spark, sf001)).count("BroadcastHashJoin") == 0


def test_two_stage_salted_sum_has_two_aggregation_shuffles(spark, sf001, no_auto_broadcast):
    plan = physical(skew.salted_partial_sum(spark, sf001).groupBy("r_name", "order_year").sum("partial_revenue"))
    assert re.search(r"Exchange hashpartitioning\(r_name#\d+, order_year#\d+, salt#\d+", plan)
    assert re.search(r"Exchange hashpartitioning\(r_name#\d+, order_year#\d+, \d+\)", plan)


@pytest.mark.parametrize("name", sorted(jobs()))
def test_no_cross_joins(spark, sf001, tmp_path, no_auto_broadcast, name):
    fn = jobs()[name]
    kwargs = {"output": str(tmp_path / "out")} if "output" in inspect.signature(fn).parameters else {}
    plan = physical(fn(spark, sf001, **kwargs))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
