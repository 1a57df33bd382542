"""Streaming jobs: restarts, re-landed files and repeated batches count every line once."""

import random
from decimal import Decimal

from saltmarsh.operators import run_log
from saltmarsh.sources.run_logs import RAW_LINE_SCHEMA
from saltmarsh.streaming import rolled_log_stream, run_log_stream, sales_stream
from tests.test_run_log import made_up_log, task_end


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def sales_file(name, amounts):
    # Made-up sales lines for the test.
    return [(i, i, a, c, name, i + 2) for i, (a, c) in enumerate(amounts)]


def test_run_log_stream_counts_each_line_once(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    rows = made_up_log()
    schema = RAW_LINE_SCHEMA.simpleString()
    land(spark, rows[:6], schema, landing)
    run(run_log_stream.start_run_log_stream(spark, landing, work))
    land(spark, rows[6:] + [rows[3]], schema, landing)  # a copy of an earlier line arrives later
    run(run_log_stream.start_run_log_stream(spark, landing, work))
    got = sorted(tuple(r) for r in run_log_stream.read_summary(spark, work).collect())
    expected = run_log.stage_summary(run_log.task_records(spark.createDataFrame(rows, schema)))
    assert got == sorted(tuple(r) for r in expected.collect())
    handle = run_log_stream._process_batch(run_log_stream._paths(work))
    handle(spark.createDataFrame(rows[6:], schema), 1)  # re-run of batch 1 after a failure
    again = sorted(tuple(r) for r in run_log_stream.read_summary(spark, work).collect())
    assert again == got


def test_reading_before_any_batch_gives_empty_tables(spark, tmp_path):
    assert sales_stream.read_totals(spark, str(tmp_path / "a")).count() == 0
    summary = run_log_stream.read_summary(spark, str(tmp_path / "b"))
    assert summary.count() == 0 and summary.columns[:3] == ["app_id", "stage_id", "stage_attempt_id"]


def test_sales_stream_reads_csv_files_across_restarts(spark, tmp_path):
    landing, work = tmp_path / "daily", str(tmp_path / "work")
    landing.mkdir()
    # Made-up daily sales files.
    (landing / "orders_2026-01-01_000.csv").write_text('order_id,customer_id,amount,country\n1,5,"10.50",us\n2,,bad,DE\n')
    run(sales_stream.start_sales_revenue_stream(spark, str(landing), work))
    (landing / "orders_2026-01-02_000.csv").write_text("order_id,customer_id,amount,country\n3,7, 4.5 ,US\n\n5,1,2,FR\n")
    run(sales_stream.start_sales_revenue_stream(spark, str(landing), work))
    got = {r.country: r.total_revenue for r in sales_stream.read_totals(spark, work).collect()}
    assert got == {"US": Decimal("15.00"), "FR": Decimal("2.00")}
    bad = [(r.source_file, r.line_no, r.reason) for r in sales_stream.read_quarantine(spark, work).collect()]
    assert bad == [("orders_2026-01-01_000.csv", 3, "bad_amount")]


def test_a_corrected_file_replaces_all_of_its_earlier_version(spark, tmp_path):
    work = str(tmp_path / "work")
    handle = sales_stream._process_batch(sales_stream._paths(work))
    # Made-up sales files: their header, then lines.
    header = "order_id,customer_id,amount,country\n"
    versions = [
        [("a.csv", header + "1,1,5,US\n"), ("b.csv", header + "2,1,bad,US\n"), ("c.csv", header + "3,1,7,DE\n")],
        [("a.csv", header + "1,1,bad,US\n"), ("b.csv", header + "2,1,6,US\n"), ("c.csv", header)],
        [("b.csv", header)],
    ]
    expected = [({"US": 5, "DE": 7}, ["b.csv"]), ({"US": 6}, ["a.csv"]), ({}, ["a.csv"])]
    for batch_id, (files, (totals, bad)) in enumerate(zip(versions, expected)):
        handle(spark.createDataFrame(files, "source_file string, value string"), batch_id)
        assert {r.country: r.total_revenue for r in sales_stream.read_totals(spark, work).collect()} == totals
        assert [r.source_file for r in sales_stream.read_quarantine(spark, work).collect()] == bad


def test_late_log_lines_count_and_copies_do_not(spark, tmp_path):
    work = str(tmp_path / "work")
    rows, schema = made_up_log(), RAW_LINE_SCHEMA.simpleString()
    handle = run_log_stream._process_batch(run_log_stream._paths(work))
    for batch_id, part in enumerate([rows[1::2], rows[::2], rows]):
        handle(spark.createDataFrame(part, schema), batch_id)
    expected = run_log.stage_summary(run_log.task_records(spark.createDataFrame(rows, schema)))
    got = run_log_stream.read_summary(spark, work)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def made_up_rolled_log():
    """Made-up rolled files: one application has ended, the last file of the other is still being written."""
    rows = []
    for app, files in (("app-a", 12), ("app-b", 3)):
        for file_no in range(1, files + 1):
            lines = [task_end(file_no % 2, 0, i, i, 10 * i, failed=i == 1) for i in range(4)] + ["{cut off"]
            if (app, file_no) == ("app-a", files):
                lines.append('{"Event":"SparkListenerApplicationEnd","Timestamp":9}')
            rows += [(app, file_no, n, line) for n, line in enumerate(lines, 1)]
    return rows


def test_rolled_files_count_once_complete_in_any_order(spark, tmp_path):
    rows = made_up_rolled_log()
    whole = [r for r in rows if r[:2] != ("app-b", 3)]
    plain = spark.createDataFrame([(a, 100 * f + n, line) for a, f, n, line in whole], RAW_LINE_SCHEMA.simpleString())
    expected = sorted(map(tuple, run_log.stage_summary(run_log.task_records(plain)).collect()))
    files = sorted({r[:2] for r in rows})
    for seed in range(2):
        landing, work = str(tmp_path / f"landing-{seed}"), str(tmp_path / f"work-{seed}")
        random.Random(seed).shuffle(files)
        parts = [[r for r in rows if r[:2] in files[i : i + 4]] for i in range(0, len(files), 4)]
        parts += [parts[0][:7]]  # some lines arrive again
        for part in parts:  # the query is started anew for every batch
            land(spark, part, rolled_log_stream.ROLLED_LINES, landing)
            run(rolled_log_stream.start_rolled_log_stream(spark, landing, work))
        assert sorted(map(tuple, rolled_log_stream.read_rolled_summary(spark, work).collect())) == expected
        rolled_log_stream._process_batch(work)(spark.createDataFrame(parts[1], rolled_log_stream.ROLLED_LINES), 1)  # run again
        assert sorted(map(tuple, rolled_log_stream.read_rolled_summary(spark, work).collect())) == expected
        bad = rolled_log_stream.read_rolled_bad_lines(spark, work)
        assert sorted((r.app_id, r.file_no) for r in bad.collect()) == sorted({r[:2] for r in whole})


def test_a_file_waits_until_a_later_one_arrives(spark, tmp_path):
    work, rows = str(tmp_path / "work"), made_up_rolled_log()
    handle = rolled_log_stream._process_batch(work)
    tasks = lambda: sum(r.tasks for r in rolled_log_stream.read_rolled_summary(spark, work).collect())
    assert tasks() == 0
    for batch_id, (file_no, counted) in enumerate(((2, 0), (1, 4), (3, 8))):
        handle(spark.createDataFrame([r for r in rows if r[:2] == ("app-b", file_no)], rolled_log_stream.ROLLED_LINES), batch_id)
        assert tasks() == counted
