import datetime as dt
import random

from pyspark.sql import functions as F

from saltmarsh.operators.enrich import enrich_lineitems
from saltmarsh.operators.revenue import region_year_totals
from saltmarsh.plans import order_store
from saltmarsh.sources.order_book import load_order_book, read_table
from tests.helpers import assert_matches_sql, plan_text


def test_orders_and_lines_are_joined_where_they_lie(spark, sf001, tmp_path):
    out = str(tmp_path / "by-key")
    for _ in range(2):  # the second run replaces the first
        found = order_store.order_book_by_key(spark, sf001, out)
        assert_matches_sql(found.drop("bucket"), sf001, order_store.ORDER_BOOK_BY_KEY_SQL)
    assert "hashpartitioning" not in plan_text(found)
    buckets = {r.o_orderkey: r.bucket for r in found.collect()}
    for table, key in order_store.BY_KEY.items():
        stored = order_store.open_by_key(spark, key, f"{out}/{table}")
        original = read_table(spark, sf001, table)
        assert stored.exceptAll(original).count() == original.exceptAll(stored).count() == 0
        # Spark writes the bucket's number into the file name.
        files = stored.select(key, F.regexp_extract("_metadata.file_name", r"_([0-9]{5})\.", 1).cast("int").alias("bucket")).distinct()
        assert all(buckets.get(r[0], r.bucket) == r.bucket for r in files.collect())


def test_enrichment_leaves_stored_lines_in_place(spark, sf001, tmp_path):
    order_store.order_book_by_key(spark, sf001, str(tmp_path))
    tables = load_order_book(spark, sf001)
    stored = dict(tables)
    for role, table in (("lines", "order_lines"), ("orders", "purchase_orders")):
        stored[role] = order_store.open_by_key(spark, order_store.BY_KEY[table], f"{tmp_path}/{table}")
    plain, fast = enrich_lineitems(tables), enrich_lineitems(stored)
    assert fast.exceptAll(plain).count() == plain.exceptAll(fast).count() == 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(enrich_lineitems(stored))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Nothing is exchanged between the scan of the lines and their join.
    scan = next(i for i, row in enumerate(plan.splitlines()) if "l_orderkey" in row and "FileScan" in row)
    above = plan.splitlines()[:scan]
    join = max(i for i, row in enumerate(above) if "Join" in row and "l_orderkey" in row)
    assert not any("Exchange" in row for row in above[join:])


DIMENSIONS = {
    "customers": ([(1, 1), (2, 2), (2, 2), (3, 9)], "c_custkey long, c_nationkey int"),
    "nations": ([(1, 1), (2, 2)], "n_nationkey int, n_regionkey int"),
    "regions": ([(1, "ASIA"), (2, "EUROPE")], "r_regionkey int, r_name string"),
}
ORDERS = "o_orderkey long, o_custkey long, o_orderdate date"
LINES = "l_orderkey long, l_extendedprice decimal(15,2), l_discount decimal(15,2)"


def made_up_order(draw, key):
    """Rows of one order and its lines, made up: copies, missing dates, prices and buyers."""
    order = (key, draw.randint(1, 4), draw.choice([None, dt.date(1995, 5, 1), dt.date(1996, 5, 1)]))
    lines = [(key, draw.choice([None, draw.randint(1, 99)]), draw.choice([None, 0, 1])) for _ in range(draw.randint(0, 3))]
    return [order] * draw.randint(0, 2), lines


def test_updated_totals_equal_a_full_run(spark, tmp_path):
    draw, store = random.Random(4), str(tmp_path / "store")
    dimensions = {role: spark.createDataFrame(*rows) for role, rows in DIMENSIONS.items()}
    book = {key: made_up_order(draw, key) for key in range(40)}

    def frames(keys):
        orders, lines = ([row for k in keys for row in book.get(k, ([], []))[i]] for i in (0, 1))
        whole = [(k, None if p is None else str(p), None if d is None else str(d)) for k, p, d in lines]
        lines = spark.createDataFrame(whole, "l_orderkey long, p string, d string")
        lines = lines.select("l_orderkey", F.col("p").cast("decimal(15,2)").alias("l_extendedprice"), F.col("d").cast("decimal(15,2)").alias("l_discount"))
        return dimensions | {"orders": spark.createDataFrame(orders, ORDERS), "lines": lines}

    rows = lambda df: sorted(map(tuple, df.select("r_name", "order_year", "total_revenue").collect()), key=str)
    assert rows(order_store.start_revenue_totals(frames(book), store)) == rows(region_year_totals(frames(book)))
    changes = [draw.sample(range(50), 8) for _ in range(3)]
    for keys in (*changes, changes[-1], list(book)):  # one delivery comes twice, and in the end all orders go
        if keys is not changes[-1]:
            for key in keys:
                book.pop(key, None)
                if len(keys) < 10 and draw.random() < 0.7:
                    book[key] = made_up_order(draw, key)
        wanted = spark.createDataFrame([(k,) for k in keys], "o_orderkey long")
        assert rows(order_store.update_revenue_totals(frames(keys), wanted, store)) == rows(region_year_totals(frames(book)))
