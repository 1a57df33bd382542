"""Session helpers: shared folder, output paths and size-checked broadcasts."""

from saltmarsh import runtime


def test_output_paths_follow_the_session(spark):
    base = runtime.output_path(spark, "job", "x")
    assert base.endswith("/job/x")
    a, b = runtime.scratch_path(spark, "s"), runtime.scratch_path(spark, "s")
    assert a != b and a.startswith(runtime.shared_dir(spark))


def test_rows_within_checks_each_frame(spark):
    assert runtime.rows_within([spark.range(5), spark.range(50), spark.range(0)], 10) == [True, False, True]
    assert runtime.rows_within([], 10) == []


def test_session_conf_restores_settings(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with runtime.session_conf(spark, {key: "3", "spark.sql.adaptive.coalescePartitions.minPartitionNum": "2"}):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionNum", None) is None
