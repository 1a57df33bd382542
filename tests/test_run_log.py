"""Event-log parsing and summaries."""

import json
import math
import subprocess
import sys
import textwrap
from collections import defaultdict

import pytest

from saltmarsh.operators import run_log
from saltmarsh.plans import run_logs as jobs
from saltmarsh.sources.run_logs import RAW_LINE_SCHEMA, read_event_log_dir
from tests.helpers import assert_matches_sql

RAW = RAW_LINE_SCHEMA.simpleString()


def task_end(stage, attempt, task, index, run, failed=False, executor="1", metrics=True, task_attempt=0):
    ev = {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": stage,
        "Stage Attempt ID": attempt,
        "Task End Reason": {"Reason": "ExceptionFailure" if failed else "Success"},
        "Task Info": {"Task ID": task, "Index": index, "Attempt": task_attempt, "Launch Time": 1000,
                      "Executor ID": executor, "Finish Time": 1000 + run, "Failed": failed},
        "Task Metrics": {"Executor Run Time": run, "Disk Bytes Spilled": 0,
                         "Shuffle Read Metrics": {"Total Records Read": 5},
                         "Shuffle Write Metrics": {"Shuffle Bytes Written": 7}} if metrics else None,
    }
    return json.dumps(ev)


def made_up_log():
    """A made-up event log of two applications, with the cases the reports must handle."""
    a = [
        json.dumps({"Event": "SparkListenerLogStart"}),
        json.dumps({"Event": "SparkListenerApplicationStart", "App Name": "demo", "Timestamp": 100}),
        json.dumps({"Event": "SparkListenerStageSubmitted", "Stage Info": {"Stage ID": 0, "Stage Attempt ID": 0}}),
        task_end(0, 0, 0, 0, 10),
        task_end(0, 0, 1, 1, 30, failed=True, metrics=False),
        task_end(0, 0, 2, 1, 20, task_attempt=1),
        task_end(0, 0, 3, 2, 400, executor="2"),
        json.dumps({"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": 0, "Stage Attempt ID": 0}}),
        json.dumps({"Event": "SparkListenerStageSubmitted", "Stage Info": {"Stage ID": 0, "Stage Attempt ID": 1}}),
        task_end(0, 1, 4, 3, 0, failed=True),
        json.dumps({"Event": "SomethingNew", "x": [1, 2]}),
        json.dumps({"Event": "SparkListenerApplicationEnd", "Timestamp": 900}),
    ]
    b = [
        json.dumps({"Event": "SparkListenerApplicationStart", "App Name": "cut", "Timestamp": 50}),
        task_end(3, 0, 0, 0, 0),
        task_end(3, 0, 1, 1, 0),
        "[1, 2]",
        '{"Event":"SparkListenerTaskEnd","Stage ID":3,"Stage Attempt',  # cut off
    ]
    rows = [("app-a", i + 1, line) for i, line in enumerate(a)] + [("app-b", i + 1, line) for i, line in enumerate(b)]
    return rows + [rows[4], rows[-1]]  # two lines stored twice


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(made_up_log(), RAW)


def test_task_records_and_bad_lines(spark, lines):
    recs = run_log.task_records(lines).collect()
    assert len(recs) == 7
    by_line = {(r.app_id, r.line_no): r for r in recs}
    failed = by_line[("app-a", 5)]
    assert failed.failed and failed.run_time_ms is None and failed.end_reason == "ExceptionFailure"
    bad = sorted((r.app_id, r.line_no) for r in run_log.bad_lines(lines).collect())
    assert bad == [("app-b", 4), ("app-b", 5)]


def test_summaries(spark, lines):
    recs = run_log.task_records(lines)
    summary = {(r.app_id, r.stage_id, r.stage_attempt_id): r for r in run_log.stage_summary(recs).collect()}
    s = summary[("app-a", 0, 0)]
    assert (s.tasks, s.failed_tasks, s.run_time_ms, s.shuffle_bytes_written) == (4, 1, 430, 21)
    skew = {(r.app_id, r.stage_id, r.stage_attempt_id): r for r in run_log.stage_task_skew(recs).collect()}
    first = skew[("app-a", 0, 0)]
    assert (first.tasks, first.median_run_ms, first.max_run_ms, first.skew_ratio) == (3, 20, 400, 20.0)
    assert skew[("app-a", 0, 1)].skew_ratio is None  # median 0
    assert skew[("app-b", 3, 0)].skew_ratio is None
    failed = {r.task_index: r.recovered for r in run_log.failed_tasks(recs).collect()}
    assert failed == {1: True, 3: False}
    load = {(r.app_id, r.executor_id): r.tasks for r in run_log.executor_load(recs).collect()}
    assert load == {("app-a", "1"): 4, ("app-a", "2"): 1, ("app-b", "1"): 2}
    top = run_log.slowest_tasks(recs, 3).collect()
    assert [(r.rank, r.run_time_ms) for r in top] == [(1, 400), (2, 20), (3, 10)]


def test_application_runs_and_retries(spark, lines):
    apps = {r.app_id: r for r in run_log.application_runs(lines).collect()}
    assert apps["app-a"].finished and apps["app-a"].duration_ms == 800 and apps["app-a"].task_count == 5
    assert not apps["app-b"].finished and apps["app-b"].end_ms is None and apps["app-b"].app_name == "cut"
    assert apps["app-b"].last_line_no == 3
    # An application of which only a cut-off line is left, made up for the test.
    lost = run_log.application_runs(spark.createDataFrame([("app-c", 1, '{"Event":"Spark')], RAW)).collect()
    assert [tuple(r) for r in lost] == [("app-c", None, None, None, False, None, 0, None)]
    retries = sorted(tuple(r) for r in run_log.stage_retries(lines).collect())
    assert retries == [("app-a", 0, 0, 4, 1, True), ("app-a", 0, 1, 1, 1, False)]


def test_quantiles_against_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for stage in range(3):
        n = [1, 7, 400][stage]
        for t in range(n):
            rows.append(("app", len(rows) + 1, task_end(stage, 0, t, t, rng.randint(0, 10_000))))
    recs = run_log.task_records(spark.createDataFrame(rows, RAW))
    got = {r.stage_id: r for r in run_log.stage_task_quantiles(recs).collect()}
    runs = defaultdict(list)
    for _, _, line in rows:
        ev = json.loads(line)
        runs[ev["Stage ID"]].append(ev["Task Metrics"]["Executor Run Time"])
    for stage, values in runs.items():
        values.sort()
        n = len(values)
        r = got[stage]
        assert (r.min_run_ms, r.max_run_ms) == (values[0], values[-1])
        for q, v in ((0.25, r.p25_run_ms), (0.5, r.p50_run_ms), (0.75, r.p75_run_ms)):
            exact = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= tol
        assert r.min_run_ms <= r.p25_run_ms <= r.p50_run_ms <= r.p75_run_ms <= r.max_run_ms


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_log_jobs_match_sql(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    for job, sql in (
        (jobs.task_records, jobs.TASK_RECORDS_SQL),
        (jobs.run_log_summary, jobs.RUN_LOG_SUMMARY_SQL),
        (jobs.run_log_bad_lines, jobs.RUN_LOG_BAD_LINES_SQL),
        (jobs.application_runs, jobs.APPLICATION_RUNS_SQL),
        (jobs.stage_task_skew, jobs.STAGE_TASK_SKEW_SQL),
        (jobs.failed_tasks, jobs.FAILED_TASKS_SQL),
        (jobs.executor_load, jobs.EXECUTOR_LOAD_SQL),
        (jobs.slowest_tasks, jobs.SLOWEST_TASKS_SQL),
        (jobs.stage_retries, jobs.STAGE_RETRIES_SQL),
    ):
        assert_matches_sql(job(spark, root), root, sql)


def test_rolled_logs_are_numbered_across_files(spark, tmp_path):
    folder = tmp_path / "eventlog_v2_app-20260301090743-0001"
    folder.mkdir()
    # Made-up rolled log: two files of one application, the second continuing the first.
    (folder / "events_1_app-20260301090743-0001").write_text('{"Event":"A"}\n{"Event":"B"}\n')
    (folder / "events_2_app-20260301090743-0001").write_text('{"Event":"C"}\n')
    (folder / "appstatus_app-20260301090743-0001").write_text("")
    got = sorted(tuple(r) for r in read_event_log_dir(spark, str(tmp_path)).collect())
    app = "app-20260301090743-0001"
    assert got == [(app, 1, '{"Event":"A"}'), (app, 2, '{"Event":"B"}'), (app, 3, '{"Event":"C"}')]


def test_reads_a_real_event_log(spark, tmp_path):
    logs = tmp_path / "events"
    logs.mkdir()
    script = textwrap.dedent(
        f"""
        from pyspark.sql import SparkSession
        s = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", "{logs}")
             .config("spark.eventLog.compress", "true").getOrCreate())
        s.range(1000).repartition(3).selectExpr("id % 3 AS k").groupBy("k").count().collect()
        s.range(100).selectExpr("id % 7 AS k").groupBy("k").count().collect()
        s.stop()
        """
    )
    subprocess.run([sys.executable, "-c", script], check=True, capture_output=True, timeout=300)
    lines = read_event_log_dir(spark, str(logs))
    recs = run_log.task_records(lines)
    assert recs.count() > 0
    assert run_log.bad_lines(lines).count() == 0
    apps = run_log.application_runs(lines).collect()
    assert len(apps) == 1 and apps[0].finished and apps[0].task_count == recs.count()
    summary = run_log.stage_summary(recs).collect()
    assert sum(r.tasks for r in summary) == recs.count()


def test_validity_depends_on_json_syntax_only(spark):
    # Made-up lines: valid JSON with odd field types, and two broken ones.
    rows = [
        ("app", 1, '{"Event":"SparkListenerStageSubmitted","Stage Info":"not an object"}'),
        ("app", 2, '{"Event":"Custom","Stage ID":"x"}'),
        ("app", 3, '{"Event":"SparkListenerTaskEnd","Stage ID":1'),
        ("app", 4, '{"Event":"A"} trailing'),
    ]
    bad = sorted(r.line_no for r in run_log.bad_lines(spark.createDataFrame(rows, RAW)).collect())
    assert bad == [3, 4]


def test_lower_median_against_brute_force(spark):
    import random

    rng = random.Random(11)
    rows, runs = [], defaultdict(list)
    for stage in range(4):
        for t in range([1, 2, 9, 500][stage]):
            run = rng.choice([0, 5, 5, 7, rng.randint(0, 3000)])
            rows.append(("app", len(rows) + 1, task_end(stage, 0, t, t, run)))
            runs[stage].append(run)
    got = {r.stage_id: r for r in run_log.stage_task_skew(run_log.task_records(spark.createDataFrame(rows, RAW))).collect()}
    for stage, values in runs.items():
        values.sort()
        r = got[stage]
        assert (r.tasks, r.max_run_ms) == (len(values), values[-1])
        assert r.median_run_ms == values[math.ceil(len(values) / 2) - 1]


@pytest.mark.parametrize(
    ("line", "valid"),
    [('{"Event":"x"}', True), (' {"Event":"x","a":[{}]} ', True), ("{}", True), ('{"Event":"x"}{"Event":"y"}', False), ('{"Event":"x"},{"Event":"y"}', False),
     ('{"Event":"x"}}', False), ('{"Event":"x"} tail}', False), ("{'Event':'x'}", False), ('{"Event":"x","a":NaN}', False), ('{"Event":"x"', False), ("[1]", False), ("7", False), ("", False)],
)
def test_a_valid_line_is_exactly_one_object(spark, line, valid):
    lines = spark.createDataFrame([("app", 1, line)], RAW)
    assert run_log.bad_lines(lines).count() == int(not valid)


def test_a_field_of_another_type_is_null(spark):
    line = task_end(0, 0, 0, 0, 10).replace('"Stage ID": 0', '"Stage ID": "x"')
    row = run_log.task_records(spark.createDataFrame([("app", 1, line)], RAW)).first()
    assert row is not None and row.stage_id is None
