"""Large tables are dealt out so that a task's share doesn't grow with them."""

import pytest
from pyspark.sql import functions as F

from saltmarsh import runtime
from saltmarsh.plans import revenue_sample, skew
from saltmarsh.sources.order_book import read_table
from tests.helpers import plan_text


# As with tables that are too large to be broadcast.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture()
def small_shares(monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", 500)
    return 500


def largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_only_large_tables_are_dealt_out(spark, small_shares):
    assert runtime.partitions_for(spark.range(4000)) is None
    assert runtime.partitions_for(spark.range(4001)) == 9
    assert runtime.partitions_for(spark.range(100_000)) == 200


def test_joined_lines_of_a_year_come_in_small_tasks(spark, sf01, small_shares):
    lines = read_table(spark, sf01, "order_lines").count()
    assert lines > 20 * small_shares
    with runtime.session_conf(spark, NO_BROADCAST):
        assert largest_task(skew.year_lines(spark, sf01).select("l_orderkey")) <= 2 * small_shares
    counts = skew.partition_distribution(spark, sf01).agg(F.sum("row_count")).first()[0]
    assert counts == skew.skewed_set(spark, sf01).count()


def test_lines_are_dealt_out_before_their_priorities(spark, sf01, small_shares, monkeypatch, scratch):
    seen, draw = [], revenue_sample.with_priority
    monkeypatch.setattr(revenue_sample, "with_priority", lambda lines, seed: seen.append(lines) or draw(lines, seed))
    revenue_sample.revenue_sample(spark, sf01, scratch)
    assert "REPARTITION_BY_NUM" in plan_text(seen[0])


def test_lines_are_dealt_out_before_they_are_salted(spark, sf01, small_shares):
    assert "REPARTITION_BY_NUM" in plan_text(skew.salted_line_sum(spark, sf01))


def test_copies_are_numbered_in_small_tasks(spark, sf01, small_shares, scratch):
    assert largest_task(skew.numbered_set(spark, sf01)) <= 2 * small_shares
    skew.salted_revenue_job(spark, sf01, output=scratch)
    inputs = spark.read.parquet(f"{scratch}/histograms").where("histogram = 'input rows per partition'")
    assert inputs.count() == 6 and inputs.agg(F.sum("row_count")).first()[0] == skew.skewed_set(spark, sf01).count()
