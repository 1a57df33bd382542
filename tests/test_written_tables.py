"""Cleaned lines, the even export, daily sales, merged logs and run comparisons."""

import glob
import json

import pytest
from pyspark.sql import functions as F

from saltmarsh.plans import daily_sales, run_history
from tests.helpers import bag


def _sales(spark, *rows):
    columns = "source_file string, line_no int, order_id long, customer_id long, amount string, country string"
    return spark.createDataFrame([(f, n, order, 1, amount, "US") for f, n, order, amount in rows], columns)


def test_only_changed_days_are_written_again(spark, scratch):
    first = [("sales_2026-01-01.csv", 2, 1, "10"), ("sales_2026-01-02.csv", 2, 2, "20"), ("sales_2026-01-03.csv", 2, 3, "30")]
    run = lambda *rows: bag(daily_sales.daily_sales_table(spark, "", scratch, _sales(spark, *rows)).select(F.dayofmonth("sales_day"), "orders", "corrected_orders", "total_revenue").collect())
    files = lambda day: glob.glob(f"{scratch}/sales_day=2026-01-0{day}/*.parquet")
    assert run(*first) == [(1, 1, 0, "10"), (2, 1, 0, "20"), (3, 1, 0, "30")]
    before = [files(day) for day in (1, 2, 3)]
    # A correction restates day 2; an older file moves order 3 to day 1 and leaves day 3 empty.
    later = [("sales_2026-01-04_fix.csv", 2, 2, "25"), ("sales_2026-01-01.csv", 3, 3, "5")]
    assert run(*first, *later) == [(1, 2, 1, "40"), (2, 1, 1, "25")]
    assert files(1) != before[0] and files(2) != before[1]
    before = [files(day) for day in (1, 2, 3)]
    assert run(*later, *first) == [(1, 2, 1, "40"), (2, 1, 1, "25")]
    assert [files(day) for day in (1, 2, 3)] == before


def test_merged_logs_follow_file_numbers(spark):
    # Made-up log lines: file 10 comes after file 9, and an unfinished application is left out.
    end = json.dumps({"Event": "SparkListenerApplicationEnd"})
    rows = [("a", 10, 1, "x"), ("a", 10, 2, end), ("a", 9, 5, "w"), ("a", 9, 2, "v"), ("b", 1, 1, "{}"), ("b", 1, 2, end[:-1])]
    lines = spark.createDataFrame(rows + rows[:1], "app_id string, file_no int, line_no long, line string")
    merged = run_history.merged_log_lines(lines).orderBy("line_no").collect()
    assert [tuple(r) for r in merged] == [("a", 1, "v"), ("a", 2, "w"), ("a", 3, "x"), ("a", 4, end)]
