from collections import defaultdict

from pyspark.sql import functions as F

from saltmarsh.plans import revenue_sample as sampling
from saltmarsh.plans.order_book import REVENUE_BY_REGION_YEAR_SQL
from tests.helpers import sql_rows


def made_up(spark, n):
    """Lines made up for the test: uneven revenue, some negative, zero or NULL, and repeated lines."""
    revenue = F.when(F.col("id") % 50 == 0, F.lit(0)).when(F.col("id") % 51 == 0, None).otherwise((F.col("id") * 7919 % 1000) * (F.col("id") * 31 % 97) - 900)
    rows = spark.range(n).select(
        F.when(F.col("id") % 10 < 7, "A").when(F.col("id") % 10 < 9, "B").otherwise("C").alias("r_name"),
        F.col("id").alias("l_orderkey"),
        F.lit(1).alias("l_linenumber"),
        revenue.cast("decimal(32,4)").alias("revenue"),
    )
    return rows.unionAll(rows.where("l_orderkey % 3 = 0"))


def totals(lines):
    return {r.r_name: float(r.total) for r in lines.groupBy("r_name").agg(F.sum("revenue").alias("total")).collect()}


def test_bounds_hold_in_repeated_draws(spark):
    lines = made_up(spark, 20_000).cache()
    exact, whole = totals(lines), float(lines.agg(F.sum(F.abs("revenue"))).first()[0])
    held, seen = 0, 0
    for seed in range(15):
        sample = sampling.top_priorities(sampling.with_priority(lines, seed), 2000)
        rows = sampling.region_estimates(sample, 2000).collect()
        assert sum(r.sampled_lines for r in rows) == 2000
        for r in rows:
            assert abs(r.estimated_revenue - exact[r.r_name]) <= 0.1 * whole and r.high - r.low <= 0.15 * whole
            held, seen = held + (r.low <= exact[r.r_name] <= r.high), seen + 1
    assert held >= 0.93 * seen


def test_samples_of_parts_merge_to_that_of_the_whole(spark):
    rows = sampling.with_priority(made_up(spark, 5000), 3)
    parts = [sampling.top_priorities(rows.where(F.col("l_orderkey") % 3 == i), 300) for i in range(3)]
    merged = sampling.top_priorities(parts[0].unionAll(parts[1]).unionAll(parts[2]), 300)
    whole = sampling.top_priorities(rows.repartition(7), 300)
    assert merged.collect() == whole.collect()


def test_a_sample_of_all_lines_is_exact(spark):
    lines = made_up(spark, 500)
    exact = totals(lines)
    for r in sampling.region_estimates(sampling.top_priorities(sampling.with_priority(lines))).collect():
        assert r.low == r.estimated_revenue == r.high == exact[r.r_name]


def test_order_book_regions(spark, sf01):
    exact = defaultdict(float)
    columns, rows = sql_rows(sf01, REVENUE_BY_REGION_YEAR_SQL)
    for row in rows:
        named = dict(zip(columns, row))
        exact[named["r_name"]] += float(named["total_revenue"] or 0)
    whole = sum(exact.values())
    found = sampling.revenue_sample(spark, sf01).collect()
    assert {r.r_name for r in found} == set(exact) and sum(r.sampled_lines for r in found) == 10_000
    assert all(abs(r.estimated_revenue - exact[r.r_name]) <= 0.05 * whole and r.high - r.low <= 0.06 * whole for r in found)
