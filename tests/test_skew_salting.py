"""Skew injection, sampling, salting, placement and heavy-hitter sketches."""

import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saltmarsh.operators import diagnostics, salting, skew
from saltmarsh.plans import skew as jobs
from tests.helpers import assert_matches_sql

D = Decimal
BASE = (
    "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_suppkey bigint, l_extendedprice decimal(15,2), "
    "l_discount decimal(15,2), n_regionkey int, r_regionkey int, r_name string, order_year int, revenue decimal(32,4)"
)


def base_rows(hot: int, cold: int, nulls: int = 0):
    rows = []
    for i in range(hot):
        rows.append((i, 1, 7, 1, D("10.00"), D("0.10"), 8, 2, "ASIA", 1996, D("9.0000")))
    for i in range(cold):
        rows.append((1000 - i, 1 + i % 3, i, 2, D(f"{i}.50"), D("0.00"), i % 5, i % 5, f"R{i % 4}", 1996, D(f"{i}.5000")))
    for i in range(nulls):
        rows.append((5000 + i, 1, 1, 1, D("1.00"), D("0.00"), None, None, None, 1996, D("1.0000")))
    return rows


@pytest.mark.parametrize("hot,cold,m", [(10, 80, 3), (0, 3, 3), (4, 60, 0), (4, 60, 1), (0, 0, 2)])
def test_inject_skew_row_count_law(spark, hot, cold, m):
    df = spark.createDataFrame(base_rows(hot, cold, nulls=3), BASE)
    out = skew.inject_skew(df, multiplier=m)
    expected = max(m, 1) * hot + min(cold, 50) + min(cold, 5)
    assert out.count() == expected
    assert out.where(F.col("r_name").isNull()).count() == 0


def test_inject_skew_picks_first_cold_rows_and_relabels_a_subset(spark):
    df = spark.createDataFrame(base_rows(5, 80), BASE).repartition(7)
    out = skew.inject_skew(df, copy_col="copy_index")
    cold = [r for r in out.collect() if r.r_name not in ("ASIA", "AUSTRALIA")]
    relabelled = [r for r in out.collect() if r.r_name == "AUSTRALIA"]
    all_cold = sorted((r[0], r[1], r[2], r[3]) for r in base_rows(0, 80))
    assert sorted((r.l_orderkey, r.l_linenumber, r.l_partkey, r.l_suppkey) for r in cold) == all_cold[:50]
    assert sorted((r.l_orderkey, r.l_linenumber) for r in relabelled) == [k[:2] for k in all_cold[:5]]
    # relabelling touches only the key
    first5 = {(r.l_orderkey, r.l_linenumber): r for r in cold}
    for r in relabelled:
        twin = first5[(r.l_orderkey, r.l_linenumber)]
        assert (r.n_regionkey, r.r_regionkey, r.revenue) == (twin.n_regionkey, twin.r_regionkey, twin.revenue)
    hot = [r.copy_index for r in out.collect() if r.r_name == "ASIA"]
    assert Counter(hot) == {0: 5, 1: 5, 2: 5}


def test_replicate_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    assert skew.replicate_rows(df, 3).count() == 9
    assert skew.replicate_rows(df, 0).count() == 3
    assert sorted(r.k for r in skew.replicate_rows(df, 2).distinct().collect()) == [1, 2]


def test_union_all_by_name_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 1)], "v string, k int")
    assert skew.union_all(a, b, a).count() == 3
    assert skew.union_all(a, b).distinct().count() == 1


def test_sample_is_repeatable_and_within_bounds(spark, sf01):
    cold = jobs.filter_cold_keys(spark, sf01)
    n = cold.count()
    s1 = jobs.sample_cold_keys(spark, sf01)
    got = s1.count()
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(got - 0.01 * n) <= 4 * sd
    ids = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice", "l_discount", "r_name"]
    base = jobs.year_lines(spark, sf01)
    a = skew.sample_rows(skew.filter_cold_keys(base).repartition(3), 0.01, 42, ids).select(*ids)
    b = skew.sample_rows(skew.filter_cold_keys(base).repartition(11), 0.01, 42, ids).select(*ids)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_add_salt_range_uniformity_and_split_invariance(spark):
    rows = [(i, "HOT" if i % 10 else f"K{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "id bigint, k string")
    n = 6
    a = salting.add_salt(df.repartition(3), n, seed=5, id_cols=["id"])
    b = salting.add_salt(df.repartition(13), n, seed=5, id_cols=["id"])
    assert a.exceptAll(b).count() == 0
    counts = Counter(r.salt for r in a.where("k = 'HOT'").collect())
    h = sum(counts.values())
    assert set(counts) == set(range(n))
    assert all(abs(c - h / n) <= 4 * math.sqrt(h / n) for c in counts.values())
    other = salting.add_salt(df, n, seed=6, id_cols=["id"])
    assert other.exceptAll(a).count() > 0


def test_salted_key_format(spark):
    df = spark.createDataFrame([("ASIA", 7), (None, 3), ("A_B", 0)], "r_name string, salt int")
    got = [r.salted_region for r in salting.with_salted_key(df).collect()]
    assert got == ["ASIA_7", "3", "A_B_0"]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["ASIA", "EUROPE", None, "A_1"]),
            st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=4)),
        ),
        max_size=40,
    ),
    n=st.integers(min_value=1, max_value=9),
    seed=st.integers(min_value=0, max_value=10),
)
def test_two_stage_sum_equals_plain_sum(spark, rows, n, seed):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "id int, k string, revenue decimal(32,4)")
    plain = {r.k: r.total_revenue for r in df.groupBy("k").agg(F.sum("revenue").alias("total_revenue")).collect()}
    salted = {r.k: r.total_revenue for r in salting.two_stage_sum(df, ["k"], n, seed, ["id"]).collect()}
    assert salted == plain


def test_repartition_places_each_key_in_one_partition(spark, sf01):
    df = jobs.repartition_by_key(spark, sf01)
    ids = df.groupBy("r_name").agg(F.countDistinct("partition_id").alias("n"), F.first("partition_id").alias("p"))
    assert all(r.n == 1 for r in ids.collect())
    check = ids.withColumn("expected", F.pmod(F.hash("r_name"), F.lit(20)))
    assert check.where("p != expected").count() == 0
    salted = jobs.repartition_by_salted_key(spark, sf01)
    assert salted.groupBy("salted_region").agg(F.countDistinct("partition_id").alias("n")).where("n > 1").count() == 0
    assert salted.where("r_name = 'ASIA'").select("partition_id").distinct().count() > 1
    before = max(r.row_count for r in jobs.partition_distribution(spark, sf01).collect())
    after = max(r.row_count for r in diagnostics.partition_distribution(salted).collect())
    assert after < before


def test_placement_search_matches_real_repartition(spark, sf01):
    rows = jobs.numbered_set(spark, sf01)
    placed = salting.placement_by_salt_count(rows, "r_name", [20], 20, 0, jobs.SALT_ID)
    predicted = {r.partition_id: r.row_count for r in placed.collect()}
    real = diagnostics.partition_distribution(jobs.repartition_by_salted_key(spark, sf01, 20))
    assert predicted == {r.partition_id: r.row_count for r in real.collect()}
    search = {r.num_salts: r for r in jobs.salt_count_search(spark, sf01).collect()}
    chosen = [n for n, r in search.items() if r.chosen]
    assert len(chosen) == 1 and search[chosen[0]].balanced
    assert not any(r.balanced for n, r in search.items() if n < chosen[0])
    assert sorted(search) == list(range(1, max(search) + 1))


def test_partition_distribution_counts_add_up(spark):
    df = spark.range(1000).repartition(7)
    hist = diagnostics.partition_distribution(df).collect()
    assert sum(r.row_count for r in hist) == 1000 and len(hist) == 7
    assert diagnostics.partition_distribution(spark.range(0)).count() == 0


def test_heavy_hitters_bounds_against_brute_force(spark):
    rng = random.Random(3)
    keys = [1] * 3000 + [2] * 700 + [3] * 120 + [None] * 400 + [rng.randint(10, 5000) for _ in range(15000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(6)
    n = len(keys)
    true = Counter(keys)
    capacity = 50
    got = {r.k: r.est_count for r in diagnostics.heavy_hitters(df, "k", 0.01, capacity).collect()}
    for key, c in true.items():
        if c >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert true[key] <= est <= true[key] + n / (capacity + 1)
        assert true[key] >= 0.005 * n


def test_hot_key_report_and_sketch(spark, sf01, odd):
    from saltmarsh.plans.skew import HOT_KEY_REPORT_SQL

    for root in (sf01, odd):
        assert_matches_sql(jobs.hot_key_report(spark, root), root, HOT_KEY_REPORT_SQL)
    top = jobs.hot_key_report(spark, sf01).first()
    sketch = {r.l_partkey: r for r in jobs.hot_key_sketch(spark, sf01).collect()}
    assert top.l_partkey in sketch and sketch[top.l_partkey].est_count >= top.row_count


def test_salted_revenue_by_part_spreads_the_hot_key(spark, sf01, odd):
    from saltmarsh.plans.skew import SALTED_REVENUE_BY_PART_SQL

    for root in (sf01, odd):
        assert_matches_sql(jobs.salted_revenue_by_part(spark, root), root, SALTED_REVENUE_BY_PART_SQL)
    top = jobs.hot_key_report(spark, sf01).first().l_partkey
    salts = Counter(r.l_partkey for r in jobs.part_partials(spark, sf01).collect())
    assert salts[top] == 8
    assert max(c for k, c in salts.items() if k != top) == 1


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.filter_hot_key, jobs.FILTER_HOT_KEY_SQL),
        (jobs.filter_cold_keys, jobs.FILTER_COLD_KEYS_SQL),
        (jobs.limit_cold_rows, jobs.LIMIT_COLD_ROWS_SQL),
        (jobs.relabel_key, jobs.RELABEL_KEY_SQL),
        (jobs.replicate_rows, jobs.REPLICATE_ROWS_SQL),
        (jobs.inject_skew, jobs.INJECT_SKEW_SQL),
        (jobs.union_all, jobs.UNION_ALL_SQL),
        (jobs.skewed_revenue_job, jobs.SKEWED_REVENUE_JOB_SQL),
        (jobs.salted_revenue_job, jobs.SALTED_REVENUE_JOB_SQL),
        (jobs.salted_final_sum, jobs.SALTED_FINAL_SUM_SQL),
        (jobs.salted_line_sum, jobs.SALTED_LINE_SUM_SQL),
    ],
)
def test_skew_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_salted_partial_sums_add_up(spark, sf01):
    plain = {(r.r_name, r.order_year): r.total_revenue for r in jobs.skewed_revenue_job(spark, sf01).collect()}
    for partials, col, n in (
        (jobs.salted_partial_sum(spark, sf01), "salt", 6),
        (jobs.salted_key_partial_sum(spark, sf01), "salted_region", 20),
    ):
        rows = partials.collect()
        sums, counts = {}, Counter()
        for r in rows:
            key = (r.r_name, r.order_year)
            counts[key] += 1
            if r.partial_revenue is not None:
                sums[key] = sums.get(key, 0) + r.partial_revenue
        assert sums == {k: v for k, v in plain.items() if v is not None}
        assert all(1 <= c <= n for c in counts.values())
        if col == "salted_region":
            assert all(r.salted_region.startswith(f"{r.r_name}_") for r in rows if r.r_name)


def test_salted_revenue_job_writes_labelled_histograms(spark, sf001, tmp_path):
    out = str(tmp_path / "salted")
    totals = jobs.salted_revenue_job(spark, sf001, output=out)
    hist = spark.read.parquet(f"{out}/histograms")
    labels = {r.histogram for r in hist.select("histogram").distinct().collect()}
    assert labels == {"input rows per partition", "partial-sum rows per partition"}
    inputs = hist.where("histogram = 'input rows per partition'").agg(F.sum("row_count")).first()[0]
    assert inputs == jobs.skewed_set(spark, sf001).count()
    assert totals.count() == jobs.skewed_revenue_job(spark, sf001).count()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_salting_balance_report(spark, sf001):
    rep = jobs.salting_balance_report(spark, sf001).collect()
    assert [r.partition_id for r in rep] == list(range(20))
    assert sum(r.rows_before for r in rep) == sum(r.rows_after for r in rep) == jobs.skewed_set(spark, sf001).count()
    assert max(r.rows_after for r in rep) < max(r.rows_before for r in rep)


def test_salted_join_is_the_same_bag_as_the_plain_join(spark):
    # A third of the left rows share one key; the right side repeats that key twice.
    left = spark.createDataFrame(
        [(i, 7 if i % 3 == 0 else i % 50, f"v{i}") for i in range(600)] + [(999, None, "null key")],
        "id bigint, k bigint, v string",
    )
    right = spark.createDataFrame([(7, "a"), (7, "b"), (3, "c"), (None, "d")] + [(k, f"r{k}") for k in range(10, 20)],
                                  "rk bigint, w string")
    hot = diagnostics.heavy_hitters(left, "k", 0.1).select(F.col("k").alias("key"))
    salted = salting.salted_join(left, right, "k", "rk", hot, 8, left_ids=["id"])
    plain = left.join(right, left.k == right.rk)
    assert sorted(tuple(r) for r in salted.collect()) == sorted(tuple(r) for r in plain.collect())
    assert salted.count() == 504  # 200 hot rows x 2 copies, 8 more k=7 rows x 2, 8 with k=3, 80 with k in 10..19


def test_salted_enrichment_matches_sql(spark, sf01, odd):
    from saltmarsh.plans import order_book

    for root in (sf01, odd):
        assert_matches_sql(order_book.salted_enrich_lineitems(spark, root), root, order_book.ENRICHED_FACT_SQL)


def test_salted_group_totals_equal_plain_totals(spark, sf01):
    from saltmarsh.functions.money import line_revenue
    from saltmarsh.sources.order_book import read_table

    lines = read_table(spark, sf01, "order_lines")
    hot = diagnostics.heavy_hitters(lines, "l_partkey", 0.01).select("l_partkey")
    measures = {"n": F.lit(1).cast("bigint"), "rev": line_revenue()}
    salted = salting.salted_group_totals(lines, "l_partkey", hot, 8, measures, id_cols=["l_orderkey", "l_linenumber"])
    plain = lines.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("n"), F.sum(line_revenue()).alias("rev"))
    assert sorted(tuple(r) for r in salted.collect()) == sorted(tuple(r) for r in plain.collect())


def test_copies_of_a_row_are_drawn_independently(spark):
    """Made-up copies of one row: about the right share is sampled and all salts occur, under any split."""
    from saltmarsh.operators.salting import add_salt
    from saltmarsh.operators.skew import number_copies, sample_rows

    seen = []
    for parts in (1, 7):
        copies = number_copies(spark.range(2000).selectExpr("1 AS a", "'x' AS b").repartition(parts))
        assert 900 < sample_rows(copies, 0.5, 3).count() < 1100
        seen.append(sorted(tuple(r) for r in add_salt(copies, 6).groupBy("salt").count().collect()))
    assert seen[0] == seen[1] and len(seen[0]) == 6


def test_rows_without_a_key_are_salted_when_they_are_hot(spark):
    df = spark.range(1000).selectExpr("id", "CASE WHEN id < 50 THEN id END AS k")
    hot = diagnostics.hot_keys(df, "k", 0.1)
    partials = salting.hot_key_partials(df, "k", hot, 8, {"n": F.lit(1)}, id_cols=["id"]).where("k IS NULL").collect()
    assert len(partials) == 8 and sum(r.n for r in partials) == 950
