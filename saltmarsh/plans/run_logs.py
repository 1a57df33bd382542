"""Event-log jobs: task records, stage and executor summaries, application runs.

Input is the raw event-log lines under a root folder (table ``run_log_lines``: ``app_id``,
``line_no``, ``line``), or, passed as ``lines=``, lines read from an event-log folder with
``saltmarsh.sources.run_logs.read_event_log_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saltmarsh.operators import run_log
from saltmarsh.plans.order_book import job_output
from saltmarsh.sources import sinks
from saltmarsh.sources.run_logs import read_run_log_lines

# Valid JSON object lines, deduplicated, as DuckDB SQL; task records parsed from them.
LOG_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT app_id, line_no, line FROM run_log_lines),
v AS (
  SELECT app_id, line_no, line, CAST(CASE WHEN json_valid(line) THEN line END AS JSON) AS j FROM d
  WHERE json_valid(line) AND left(trim(line), 1) = '{'
),
e AS (SELECT app_id, line_no, j, j->>'Event' AS event FROM v),
t AS (
  SELECT app_id, line_no,
    CAST(j->>'Stage ID' AS INTEGER) AS stage_id,
    CAST(j->>'Stage Attempt ID' AS INTEGER) AS stage_attempt_id,
    CAST(j->'Task Info'->>'Task ID' AS BIGINT) AS task_id,
    CAST(j->'Task Info'->>'Index' AS INTEGER) AS task_index,
    CAST(j->'Task Info'->>'Attempt' AS INTEGER) AS task_attempt,
    j->'Task Info'->>'Executor ID' AS executor_id,
    CAST(j->'Task Info'->>'Launch Time' AS BIGINT) AS launch_time_ms,
    CAST(j->'Task Info'->>'Finish Time' AS BIGINT) AS finish_time_ms,
    CAST(j->'Task Info'->>'Failed' AS BOOLEAN) AS failed,
    j->'Task End Reason'->>'Reason' AS end_reason,
    CAST(j->'Task Metrics'->>'Executor Run Time' AS BIGINT) AS run_time_ms,
    CAST(j->'Task Metrics'->>'Disk Bytes Spilled' AS BIGINT) AS disk_bytes_spilled,
    CAST(j->'Task Metrics'->'Shuffle Read Metrics'->>'Total Records Read' AS BIGINT) AS shuffle_records_read,
    CAST(j->'Task Metrics'->'Shuffle Write Metrics'->>'Shuffle Bytes Written' AS BIGINT) AS shuffle_bytes_written
  FROM e WHERE event = 'SparkListenerTaskEnd'
)
"""

TASK_RECORDS_SQL = LOG_EVENTS_SQL + "SELECT * FROM t"

RUN_LOG_SUMMARY_SQL = LOG_EVENTS_SQL + """
SELECT app_id, stage_id, stage_attempt_id, COUNT(*) AS tasks, COUNT(*) FILTER (WHERE failed) AS failed_tasks,
       CAST(SUM(run_time_ms) AS BIGINT) AS run_time_ms, CAST(SUM(disk_bytes_spilled) AS BIGINT) AS disk_bytes_spilled,
       CAST(SUM(shuffle_records_read) AS BIGINT) AS shuffle_records_read,
       CAST(SUM(shuffle_bytes_written) AS BIGINT) AS shuffle_bytes_written
FROM t GROUP BY app_id, stage_id, stage_attempt_id
"""

EXECUTOR_LOAD_SQL = LOG_EVENTS_SQL + """
SELECT app_id, executor_id, COUNT(*) AS tasks, COUNT(*) FILTER (WHERE failed) AS failed_tasks,
       CAST(SUM(run_time_ms) AS BIGINT) AS run_time_ms, CAST(SUM(disk_bytes_spilled) AS BIGINT) AS disk_bytes_spilled,
       CAST(SUM(shuffle_bytes_written) AS BIGINT) AS shuffle_bytes_written
FROM t GROUP BY app_id, executor_id
"""

STAGE_TASK_SKEW_SQL = LOG_EVENTS_SQL + """
, r AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, stage_id, stage_attempt_id ORDER BY run_time_ms) AS pos,
         COUNT(*) OVER (PARTITION BY app_id, stage_id, stage_attempt_id) AS n
  FROM t WHERE run_time_ms IS NOT NULL
)
SELECT app_id, stage_id, stage_attempt_id, MAX(n) AS tasks, MAX(run_time_ms) AS max_run_ms,
       MAX(run_time_ms) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_run_ms,
       CASE WHEN MAX(run_time_ms) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) = 0 THEN NULL
            ELSE CAST(MAX(run_time_ms) AS DOUBLE) / MAX(run_time_ms) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) END
            AS skew_ratio
FROM r GROUP BY app_id, stage_id, stage_attempt_id
"""

FAILED_TASKS_SQL = LOG_EVENTS_SQL + """
, ok AS (SELECT DISTINCT app_id, stage_id, task_index FROM t WHERE failed = false)
SELECT t.app_id, t.line_no, t.stage_id, t.stage_attempt_id, t.task_id, t.task_index, t.executor_id, t.end_reason,
       ok.app_id IS NOT NULL AS recovered
FROM t LEFT JOIN ok ON t.app_id = ok.app_id AND t.stage_id = ok.stage_id AND t.task_index = ok.task_index
WHERE t.failed
"""

SLOWEST_TASKS_SQL = LOG_EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY run_time_ms DESC, app_id, line_no) AS INTEGER) AS rank,
       app_id, line_no, stage_id, stage_attempt_id, task_index, executor_id, run_time_ms, disk_bytes_spilled
FROM t WHERE run_time_ms IS NOT NULL ORDER BY rank LIMIT 20
"""

RUN_LOG_BAD_LINES_SQL = """
SELECT DISTINCT app_id, line_no, line FROM run_log_lines
WHERE NOT (json_valid(line) AND left(trim(line), 1) = '{')
"""

APPLICATION_RUNS_SQL = LOG_EVENTS_SQL + """
, s AS (SELECT app_id, arg_min(j->>'App Name', line_no) AS app_name,
               CAST(arg_min(j->>'Timestamp', line_no) AS BIGINT) AS start_ms
        FROM e WHERE event = 'SparkListenerApplicationStart' GROUP BY app_id),
f AS (SELECT app_id, CAST(arg_max(j->>'Timestamp', line_no) AS BIGINT) AS end_ms
      FROM e WHERE event = 'SparkListenerApplicationEnd' GROUP BY app_id),
a AS (SELECT app_id, COUNT(*) FILTER (WHERE event = 'SparkListenerTaskEnd') AS task_count,
             MAX(line_no) AS last_line_no FROM e GROUP BY app_id)
SELECT l.app_id, s.app_name, s.start_ms, f.end_ms, f.app_id IS NOT NULL AS finished,
       f.end_ms - s.start_ms AS duration_ms, COALESCE(a.task_count, 0) AS task_count, a.last_line_no
FROM (SELECT DISTINCT app_id FROM run_log_lines) l LEFT JOIN a ON l.app_id = a.app_id
LEFT JOIN s ON l.app_id = s.app_id LEFT JOIN f ON l.app_id = f.app_id
"""

STAGE_RETRIES_SQL = LOG_EVENTS_SQL + """
, sub AS (SELECT DISTINCT app_id, CAST(j->'Stage Info'->>'Stage ID' AS INTEGER) AS stage_id,
                 CAST(j->'Stage Info'->>'Stage Attempt ID' AS INTEGER) AS stage_attempt_id
          FROM e WHERE event = 'SparkListenerStageSubmitted'),
comp AS (SELECT DISTINCT app_id, CAST(j->'Stage Info'->>'Stage ID' AS INTEGER) AS stage_id,
                 CAST(j->'Stage Info'->>'Stage Attempt ID' AS INTEGER) AS stage_attempt_id
          FROM e WHERE event = 'SparkListenerStageCompleted'),
multi AS (SELECT app_id, stage_id FROM sub GROUP BY app_id, stage_id HAVING COUNT(*) >= 2),
tc AS (SELECT app_id, stage_id, stage_attempt_id, COUNT(*) AS tasks, COUNT(*) FILTER (WHERE failed) AS failed_tasks
       FROM t GROUP BY ALL)
SELECT sub.app_id, sub.stage_id, sub.stage_attempt_id, COALESCE(tc.tasks, 0) AS tasks,
       COALESCE(tc.failed_tasks, 0) AS failed_tasks, comp.app_id IS NOT NULL AS completed
FROM sub JOIN multi USING (app_id, stage_id)
LEFT JOIN tc USING (app_id, stage_id, stage_attempt_id)
LEFT JOIN comp USING (app_id, stage_id, stage_attempt_id)
"""


def _lines(spark: SparkSession, root: str, lines: DataFrame | None) -> DataFrame:
    """Raw lines given by the caller (for example ``read_event_log_dir``), or the
    ``run_log_lines`` table under ``root``."""
    return lines if lines is not None else read_run_log_lines(spark, root)


def task_records(
    spark: SparkSession, root: str, output: str | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """One typed row per finished task attempt, written as a table and returned as written."""
    out = output or job_output(spark, "task_records", root)
    records = run_log.task_records(_lines(spark, root, lines))
    return sinks.write_and_read(spark, records, out)


def run_log_bad_lines(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Event-log lines that are not one complete JSON object (for example cut-off last lines)."""
    return run_log.bad_lines(_lines(spark, root, lines))


def run_log_summary(
    spark: SparkSession, root: str, output: str | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Per application, stage and attempt: tasks, failures, run time, shuffle and spill.

    Lines that are not valid JSON are set aside in ``bad_lines`` under the output folder.
    """
    out = output or job_output(spark, "run_log_summary", root)
    lines = _lines(spark, root, lines)
    sinks.write_parquet(run_log.bad_lines(lines), f"{out}/bad_lines")
    return run_log.stage_summary(run_log.task_records(lines))


def application_runs(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """One row per application with name, start, end, duration and whether it finished."""
    return run_log.application_runs(_lines(spark, root, lines))


def stage_task_skew(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Per stage attempt: longest and lower-median task run time and their ratio."""
    return run_log.stage_task_skew(run_log.task_records(_lines(spark, root, lines)))


def stage_task_quantiles(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Per stage attempt: min, approximate quartiles and max of task run time."""
    return run_log.stage_task_quantiles(run_log.task_records(_lines(spark, root, lines)))


def failed_tasks(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Every failed task attempt, and whether the same task later succeeded."""
    return run_log.failed_tasks(run_log.task_records(_lines(spark, root, lines)))


def executor_load(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Per application and executor: tasks, failures, run time, spill and shuffle bytes."""
    return run_log.executor_load(run_log.task_records(_lines(spark, root, lines)))


def slowest_tasks(spark: SparkSession, root: str, k: int = 20, lines: DataFrame | None = None) -> DataFrame:
    """The 20 longest-running task attempts across all logs."""
    return run_log.slowest_tasks(run_log.task_records(_lines(spark, root, lines)), k)


def stage_retries(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Attempts of stages that ran more than once, with tasks, failures and completion."""
    return run_log.stage_retries(_lines(spark, root, lines))


WORKER_LOAD_BY_HOUR_SQL = """
WITH d AS (SELECT DISTINCT app_id, line_no, line FROM run_log_lines WHERE json_valid(line)),
t AS (
  SELECT app_id, line->'Task Info'->>'Host' AS host, CAST(line->'Task Info'->>'Launch Time' AS BIGINT) AS s,
         CAST(line->'Task Info'->>'Finish Time' AS BIGINT) AS e
  FROM d WHERE line->>'Event' = 'SparkListenerTaskEnd'
),
p AS (
  SELECT app_id, host, h * 3600000 AS hour_start_ms, greatest(s, h * 3600000) AS s, least(e, (h + 1) * 3600000) AS e
  FROM (SELECT *, unnest(range(s // 3600000, (e - 1) // 3600000 + 1)) AS h FROM t WHERE host IS NOT NULL AND s < e)
),
c AS (SELECT a.host, a.hour_start_ms, a.s, COUNT(*) AS n FROM (SELECT DISTINCT host, hour_start_ms, s FROM p) a
      JOIN p b ON a.host = b.host AND a.hour_start_ms = b.hour_start_ms AND b.s <= a.s AND a.s < b.e GROUP BY ALL)
SELECT host, hour_start_ms, CAST(SUM(e - p.s) AS BIGINT) AS busy_ms,
       (SELECT MAX(n) FROM c WHERE c.host = p.host AND c.hour_start_ms = p.hour_start_ms) AS peak_tasks,
       COUNT(DISTINCT app_id) AS applications
FROM p GROUP BY host, hour_start_ms
"""


def worker_load_by_hour(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """How busy each worker machine was in every hour, over all applications."""
    return run_log.worker_load_by_hour(_lines(spark, root, lines))
