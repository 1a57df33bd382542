"""Order-book reports and the hourly load of workers against SQL, on ordinary and on odd rows."""

import json
from collections import Counter

import pytest

from saltmarsh.operators import diagnostics, run_log
from saltmarsh.plans import order_reports as reports
from saltmarsh.plans import run_history, run_logs
from saltmarsh.sources.order_book import ORDER_BOOK, read_table
from tests.helpers import assert_matches_sql, plan_text

JOBS = [
    (reports.order_total_check, reports.ORDER_TOTAL_CHECK_SQL),
    (reports.supplier_profit_by_nation_year, reports.SUPPLIER_PROFIT_SQL),
    (reports.suppliers_holding_up_orders, reports.SUPPLIERS_HOLDING_UP_ORDERS_SQL),
    (reports.salted_join_by_part, reports.LINES_WITH_PRODUCTS_SQL),
    (run_logs.worker_load_by_hour, run_logs.WORKER_LOAD_BY_HOUR_SQL),
    (run_history.cluster_use_by_run, run_history.CLUSTER_USE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), root, sql)


def test_previews_show_rows_of_the_tables(spark, odd):
    shown = reports.table_previews(spark, odd).collect()
    for name in ORDER_BOOK.as_dict().values():
        table = read_table(spark, odd, name)
        rows = [json.loads(r.row_json) for r in shown if r.table_name == name]
        assert len(rows) == min(20, table.count()) and list(rows[0]) == table.columns
        key = table.columns[0]
        assert not Counter(r[key] for r in rows) - Counter(r[0] for r in table.select(key).collect())


def test_worker_load_splits_tasks_at_full_hours(spark):
    # Made-up task ends: one over two hours, one that starts as the first ends, one without length.
    hour = run_log.HOUR_MS
    times = [("a", hour - 10, hour + 5), ("b", hour + 5, hour + 9), ("b", hour, hour)]
    lines = [
        (app, n, json.dumps({"Event": run_log.TASK_END, "Task Info": {"Host": "h", "Launch Time": s, "Finish Time": e}}))
        for n, (app, s, e) in enumerate(times)
    ]
    got = run_log.worker_load_by_hour(spark.createDataFrame(lines, "app_id string, line_no long, line string"))
    assert sorted(map(tuple, got.collect())) == [("h", 0, 10, 1, 1), ("h", hour, 9, 1, 2)]


def test_cluster_use_of_one_run(spark):
    # A made-up run from 0 to two hours with four cores from the start: one task over an hour's end, one beside it.
    hour = run_log.HOUR_MS
    task = lambda start, end: {"Event": run_log.TASK_END, "Task Info": {"Launch Time": start, "Finish Time": end}}
    events = [
        {"Event": run_log.APP_START, "Timestamp": 0},
        {"Event": run_log.EXECUTOR_ADDED, "Timestamp": 0, "Executor Info": {"Total Cores": 4}},
        task(hour - 100, hour + 100), task(hour - 100, hour), task(2 * hour - 1, 2 * hour + 50),
        {"Event": run_log.APP_END, "Timestamp": 2 * hour},
    ]
    lines = [("a", n, json.dumps(e)) for n, e in enumerate(events)] * 2
    got = run_history.cluster_use(spark.createDataFrame(lines, "app_id string, line_no long, line string")).collect()
    assert [tuple(r) for r in got] == [("a", 4, 8 * hour, 301, 2 * hour - 201, 101, 301 / (8 * hour))]


def test_hot_keys_need_enough_counters(spark):
    with pytest.raises(ValueError):
        diagnostics.hot_keys(spark.range(10), "id", threshold=0.0001)


def test_salted_join_moves_whole_lines_once(spark, sf001, monkeypatch):
    assert "Join" not in plan_text(reports.salted_join_by_part(spark, sf001))
    join = reports.salting.salted_join
    monkeypatch.setattr(reports.salting, "salted_join", lambda *a: join(*a).where("l_linenumber > 1"))
    with pytest.raises(RuntimeError, match="differ"):
        reports.salted_join_by_part(spark, sf001)
