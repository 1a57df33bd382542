import datetime as dt

import pytest

from saltmarsh.plans import sales_delivery
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(sales_delivery.sales_delivery_check(spark, root), root, sales_delivery.SALES_DELIVERY_SQL)


def test_missing_and_short_files(spark):
    # Made-up files: one day is missing, one is short, and names that aren't daily files don't count.
    sizes = {"orders_2026-01-01_000.csv": 10, "orders_2026-01-02_000.csv": 13, "orders_2026-01-04_000.csv": 5,
             "orders_2026-02-30_000.csv": 9, "orders_2026-01-09_000_fix.csv": 9, "orders_2026-01-04_001.csv": 1}
    lines = [(name, n) for name, size in sizes.items() for n in range(size)] * 2
    got = sales_delivery.delivery_check(spark.createDataFrame(lines, "source_file string, line_no int")).collect()
    day = lambda n: dt.date(2026, 1, n)
    assert sorted(map(tuple, got), key=str) == sorted([
        ("000", day(1), 10, None, "ok"), ("000", day(2), 13, 10.0, "ok"), ("000", day(3), 0, 11.5, "missing"),
        ("000", day(4), 5, 11.5, "short"), ("001", day(4), 1, None, "ok"),
    ], key=str)
