"""Generators: keys, foreign keys, value ranges, sizes and repeatability."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from saltmarsh.plans import generate as jobs
from saltmarsh.sources import generate


@pytest.fixture(scope="module")
def tables(spark):
    return generate.tpch_tables(spark, 0.002, seed=3)


def test_sizes_and_unique_keys(tables):
    counts = {name: df.count() for name, df in tables.items()}
    assert counts["region"] == 5 and counts["nation"] == 25
    assert counts["supplier"] == 20 and counts["customer"] == 300 and counts["part"] == 400
    assert counts["partsupp"] == 4 * counts["part"] and counts["orders"] == 3000
    assert counts["orders"] <= counts["lineitem"] <= 7 * counts["orders"]
    for name, key in [("supplier", "s_suppkey"), ("customer", "c_custkey"), ("part", "p_partkey"), ("orders", "o_orderkey")]:
        assert tables[name].select(key).distinct().count() == counts[name]
    assert tables["partsupp"].select("ps_partkey", "ps_suppkey").distinct().count() == counts["partsupp"]
    assert tables["lineitem"].select("l_orderkey", "l_linenumber").distinct().count() == counts["lineitem"]


def test_foreign_keys_and_rules(tables):
    li, o, ps = tables["lineitem"], tables["orders"], tables["partsupp"]
    assert li.join(o, li.l_orderkey == o.o_orderkey, "left_anti").count() == 0
    assert o.join(tables["customer"], o.o_custkey == F.col("c_custkey"), "left_anti").count() == 0
    assert o.where(F.col("o_custkey") % 3 == 0).count() == 0
    assert li.join(ps, (li.l_partkey == ps.ps_partkey) & (li.l_suppkey == ps.ps_suppkey), "left_anti").count() == 0
    assert tables["nation"].join(tables["region"], F.col("n_regionkey") == F.col("r_regionkey"), "left_anti").count() == 0
    bad = li.where(
        (F.col("l_quantity") < 1) | (F.col("l_quantity") > 50) | (F.col("l_discount") > 0.10) | (F.col("l_tax") > 0.08)
        | (F.col("l_receiptdate") <= F.col("l_shipdate"))
    )
    assert bad.count() == 0
    dates = o.agg(F.min("o_orderdate"), F.max("o_orderdate")).first()
    assert dates[0] >= dt.date(1992, 1, 1) and dates[1] <= dt.date(1998, 8, 2)
    # order totals and statuses agree with their lines
    charge = li.groupBy("l_orderkey").agg(
        F.sum(F.col("l_extendedprice") * (1 + F.col("l_tax")) * (1 - F.col("l_discount"))).alias("c"),
        F.collect_set("l_linestatus").alias("s"),
    )
    check = o.join(charge, o.o_orderkey == charge.l_orderkey)
    assert check.where(F.abs(F.col("o_totalprice") - F.col("c")) > 0.01).count() == 0
    assert check.where((F.size("s") > 1) & (F.col("o_orderstatus") != "P")).count() == 0


def test_repeatable(spark, tables):
    again = generate.tpch_tables(spark, 0.002, seed=3)["lineitem"]
    assert again.exceptAll(tables["lineitem"]).count() == 0
    other = generate.tpch_tables(spark, 0.002, seed=4)["lineitem"]
    assert other.exceptAll(tables["lineitem"]).count() > 0


def test_generate_jobs_write_and_read_back(spark, sf001, tmp_path):
    out = jobs.generate_tpch(spark, sf001, str(tmp_path / "tpch"), scale=0.001)
    rows = {r.table_name: r.row_count for r in out.collect()}
    assert set(rows) == set(generate.TPCH_TABLES) and rows["orders"] == 1500
    sales = jobs.generate_sales(spark, sf001, str(tmp_path / "sales"), rows=500)
    assert [f.dataType.simpleString() for f in sales.schema.fields] == ["int", "int", "double", "string"]
    got = sales.agg(F.count("*"), F.min("customer_id"), F.max("customer_id"), F.min("amount"), F.max("amount")).first()
    assert got[0] == 500 and got[1] >= 1 and got[2] <= 500 and got[3] >= 50 and got[4] <= 1000
    assert {r.country for r in sales.select("country").distinct().collect()} <= set(generate.SALES_GENERATOR_COUNTRIES)
