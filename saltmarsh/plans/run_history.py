"""Event-log jobs over whole applications: merged rolled logs and comparisons between runs.

An application rolls a long event log into several files, numbered from 1. ``merge_rolled_logs``
joins them to one log, which every other event-log job can read. ``run_comparison`` sets each
finished run beside the run of the same job before it. The SQL constants state the same results
in plain SQL; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltmarsh.operators.run_log import APP_END, APP_START, EXECUTOR_ADDED, HOUR_MS, TASK_END, parse_lines
from saltmarsh.plans.order_book import job_output
from saltmarsh.plans.run_logs import LOG_EVENTS_SQL
from saltmarsh.sources import sinks
from saltmarsh.sources.order_book import read_table
from saltmarsh.sources.run_logs import read_run_log_lines

MERGED_LOGS_SQL = """
WITH ended AS (
  SELECT DISTINCT app_id FROM rolled_log_lines
  WHERE (CASE WHEN json_valid(line) AND left(trim(line), 1) = '{' THEN line END)->>'Event' = 'SparkListenerApplicationEnd'
)
SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY file_no, line_no) AS line_no, line
FROM (SELECT DISTINCT * FROM rolled_log_lines) SEMI JOIN ended USING (app_id)
"""


def merged_log_lines(rolled: DataFrame) -> DataFrame:
    """Lines ``app_id, line_no, line`` of every finished application, numbered across its files.

    ``rolled`` has ``app_id, file_no, line_no, line``. A line's number is its place in its own
    file plus the lines of the files before, so only one file, which rolling keeps small, is ever
    sorted at once.
    """
    ended = parse_lines(rolled, [APP_END]).where(F.col("valid") & (F.col("ev.Event") == APP_END)).select("app_id").distinct()
    earlier = Window.partitionBy("app_id").orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = rolled.groupBy("app_id", "file_no").agg(F.count_distinct("line_no").alias("lines")).join(ended, "app_id", "left_semi")
    files = files.select("app_id", "file_no", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("app_id", "file_no").orderBy("line_no"))
    lines = rolled.repartition("app_id", "file_no").dropDuplicates(["app_id", "file_no", "line_no"])
    placed = lines.join(files, ["app_id", "file_no"]).withColumn("place", place)
    return placed.select("app_id", (F.col("before") + F.col("place")).alias("line_no"), "line")


def merge_rolled_logs(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Merge the rolled log files of each finished application into one log, written as a table."""
    out = output or job_output(spark, "merged_logs", root)
    return sinks.write_and_read(spark, merged_log_lines(read_table(spark, root, "rolled_log_lines")), out)


RUN_COMPARISON_SQL = LOG_EVENTS_SQL + """
, a AS (
  SELECT app_id,
    any_value(j->>'App Name') FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
    any_value(CAST(j->>'Timestamp' AS BIGINT)) FILTER (WHERE event = 'SparkListenerApplicationStart') AS start_ms,
    any_value(CAST(j->>'Timestamp' AS BIGINT)) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS end_ms
  FROM e GROUP BY app_id
  HAVING bool_or(event = 'SparkListenerApplicationStart') AND bool_or(event = 'SparkListenerApplicationEnd')
),
w AS (
  SELECT app_id, SUM(run_time_ms) AS task_time_ms, SUM(disk_bytes_spilled) AS spilled, SUM(shuffle_bytes_written) AS written
  FROM t GROUP BY app_id
),
r AS (
  SELECT app_id, app_name, start_ms, end_ms - start_ms AS duration_ms,
         CAST(coalesce(task_time_ms, 0) AS BIGINT) AS task_time_ms,
         CAST(coalesce(spilled, 0) AS BIGINT) AS disk_bytes_spilled,
         CAST(coalesce(written, 0) AS BIGINT) AS shuffle_bytes_written
  FROM a LEFT JOIN w USING (app_id)
)
SELECT *, lag(app_id) OVER job AS previous_app_id,
       duration_ms / nullif(lag(duration_ms) OVER job, 0) AS duration_ratio,
       task_time_ms / nullif(lag(task_time_ms) OVER job, 0) AS task_time_ratio
FROM r WHERE app_name IS NOT NULL WINDOW job AS (PARTITION BY app_name ORDER BY start_ms, app_id)
UNION ALL SELECT *, NULL, NULL, NULL FROM r WHERE app_name IS NULL
"""


def finished_runs(lines: DataFrame) -> DataFrame:
    """Per application that started and ended: name, start, duration and what its tasks used."""
    fields = ("Timestamp", "App Name", "Task Metrics")
    metrics = F.col("ev").getField("Task Metrics")
    events = parse_lines(lines, [APP_START, APP_END, TASK_END], fields).where("valid").select(
        "app_id",
        "line_no",
        F.col("ev.Event").alias("event"),
        F.col("ev.Timestamp").alias("at_ms"),
        F.col("ev").getField("App Name").alias("app_name"),
        metrics.getField("Executor Run Time").alias("task_time_ms"),
        metrics.getField("Disk Bytes Spilled").alias("disk_bytes_spilled"),
        metrics.getField("Shuffle Write Metrics").getField("Shuffle Bytes Written").alias("shuffle_bytes_written"),
    )
    events = events.where(F.col("event").isin(APP_START, APP_END, TASK_END)).dropDuplicates(["app_id", "line_no"])
    used = ("task_time_ms", "disk_bytes_spilled", "shuffle_bytes_written")
    runs = events.groupBy("app_id").agg(
        F.min(F.when(F.col("event") == APP_START, F.struct("line_no", "at_ms", "app_name"))).alias("started"),
        F.max(F.when(F.col("event") == APP_END, F.struct("line_no", "at_ms"))).alias("ended"),
        *(F.coalesce(F.sum(F.when(F.col("event") == TASK_END, F.col(c))), F.lit(0)).alias(c) for c in used),
    )
    return runs.where("started IS NOT NULL AND ended IS NOT NULL").select(
        "app_id",
        F.col("started.app_name").alias("app_name"),
        F.col("started.at_ms").alias("start_ms"),
        (F.col("ended.at_ms") - F.col("started.at_ms")).alias("duration_ms"),
        *used,
    )


def run_comparison(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Each finished run beside the run of the same job before it, with ratios of their times."""
    runs = finished_runs(lines if lines is not None else read_run_log_lines(spark, root))
    job = Window.partitionBy("app_name").orderBy("start_ms", "app_id")

    def before(name: str):
        return F.when(F.col("app_name").isNotNull(), F.lag(name).over(job))

    def ratio(name: str):
        previous = before(name)
        return F.when(previous != 0, F.col(name) / previous)

    return runs.select(
        "*",
        before("app_id").alias("previous_app_id"),
        ratio("duration_ms").alias("duration_ratio"),
        ratio("task_time_ms").alias("task_time_ratio"),
    )


CLUSTER_USE_SQL = LOG_EVENTS_SQL + """
, r AS (
  SELECT app_id, MIN(CAST(j->>'Timestamp' AS BIGINT)) FILTER (WHERE event = 'SparkListenerApplicationStart') AS run_start,
         MAX(CAST(j->>'Timestamp' AS BIGINT)) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS run_end
  FROM e GROUP BY app_id HAVING run_start IS NOT NULL AND run_end IS NOT NULL
),
x AS (
  SELECT app_id, SUM(CAST(j->'Executor Info'->>'Total Cores' AS BIGINT)) AS cores,
         SUM(CAST(j->'Executor Info'->>'Total Cores' AS BIGINT) * (run_end - CAST(j->>'Timestamp' AS BIGINT))) AS core_time_ms
  FROM e JOIN r USING (app_id) WHERE event = 'SparkListenerExecutorAdded' GROUP BY app_id
),
k AS (
  SELECT app_id, greatest(launch_time_ms, run_start) AS a, least(finish_time_ms, run_end) AS b
  FROM t JOIN r USING (app_id) WHERE launch_time_ms IS NOT NULL AND finish_time_ms IS NOT NULL AND a < b
),
c AS (
  SELECT app_id, moment, SUM(change) AS change
  FROM (SELECT app_id, a AS moment, 1 AS change FROM k UNION ALL SELECT app_id, b, -1 FROM k) GROUP BY app_id, moment
),
w AS (
  SELECT app_id, SUM(change) OVER p AS running, lead(moment) OVER p - moment AS ms FROM c WINDOW p AS (PARTITION BY app_id ORDER BY moment)
),
s AS (
  SELECT app_id, SUM(running * ms) AS busy, SUM(ms) FILTER (WHERE running > 0) AS any_task, SUM(ms) FILTER (WHERE running = 1) AS one_task
  FROM w GROUP BY app_id
)
SELECT app_id, CAST(coalesce(cores, 0) AS BIGINT) AS cores, CAST(coalesce(core_time_ms, 0) AS BIGINT) AS core_time_ms,
       CAST(coalesce(busy, 0) AS BIGINT) AS busy_ms, CAST(run_end - run_start - coalesce(any_task, 0) AS BIGINT) AS no_task_ms,
       CAST(coalesce(one_task, 0) AS BIGINT) AS one_task_ms, coalesce(busy, 0) / nullif(core_time_ms, 0) AS used_share
FROM r LEFT JOIN x USING (app_id) LEFT JOIN s USING (app_id)
"""


def cluster_use(lines: DataFrame) -> DataFrame:
    """Per finished application: its cores, their time, how much of it tasks used, and the time with no or one task.

    Tasks count from launch up to, not including, finish, within the run. They are cut at full hours, so
    what ran at once is counted an hour at a time, however long or busy an application is.
    """
    info, ev = F.col("ev").getField("Task Info"), F.col("ev")
    wanted = [APP_START, APP_END, EXECUTOR_ADDED, TASK_END]
    events = parse_lines(lines, wanted, ("Timestamp", "Task Info", "Executor Info")).where("valid").select(
        "app_id",
        "line_no",
        F.col("ev.Event").alias("event"),
        F.col("ev.Timestamp").alias("at"),
        ev.getField("Executor Info").getField("Total Cores").alias("cores"),
        info.getField("Launch Time").alias("start"),
        info.getField("Finish Time").alias("end"),
    )
    events = events.where(F.col("event").isin(wanted)).dropDuplicates(["app_id", "line_no"])
    added = (F.col("event") == EXECUTOR_ADDED) & F.col("at").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(added, value)), F.lit(0))
    runs = events.groupBy("app_id").agg(
        F.min(F.when(F.col("event") == APP_START, F.col("at"))).alias("run_start"),
        F.max(F.when(F.col("event") == APP_END, F.col("at"))).alias("run_end"),
        total(F.col("cores")).alias("cores"),
        total(F.col("cores") * F.col("at")).alias("added_at"),
    ).where("run_start IS NOT NULL AND run_end IS NOT NULL")
    tasks = events.where(F.col("event") == TASK_END).where("start IS NOT NULL AND end IS NOT NULL").select("app_id", "start", "end")
    tasks = tasks.join(runs.select("app_id", "run_start", "run_end"), "app_id").select(
        "app_id", F.greatest("start", "run_start").alias("start"), F.least("end", "run_end").alias("end")
    ).where("start < end")
    hours = F.expr(f"explode(sequence(start - pmod(start, {HOUR_MS}), end - 1, {HOUR_MS}L))")
    parts = tasks.withColumn("hour", hours).select(
        "app_id", "hour", F.greatest("start", "hour").alias("start"), F.least("end", F.col("hour") + HOUR_MS).alias("end")
    )
    changes = parts.select("app_id", "hour", F.expr("stack(2, start, 1L, end, -1L) AS (at, change)"))
    changes = changes.groupBy("app_id", "hour", "at").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("app_id", "hour").orderBy("at")
    spells = changes.select("app_id", F.sum("change").over(order).alias("running"), (F.lead("at").over(order) - F.col("at")).alias("ms"))
    used = spells.groupBy("app_id").agg(
        F.sum(F.col("running") * F.col("ms")).alias("busy"),
        F.sum(F.when(F.col("running") > 0, F.col("ms"))).alias("any_task"),
        F.sum(F.when(F.col("running") == 1, F.col("ms"))).alias("one_task"),
    )
    core_time, busy = F.col("cores") * F.col("run_end") - F.col("added_at"), F.coalesce("busy", F.lit(0))
    return runs.join(used, "app_id", "left").select(
        "app_id",
        "cores",
        core_time.alias("core_time_ms"),
        busy.alias("busy_ms"),
        (F.col("run_end") - F.col("run_start") - F.coalesce("any_task", F.lit(0))).alias("no_task_ms"),
        F.coalesce("one_task", F.lit(0)).alias("one_task_ms"),
        F.when(core_time != 0, busy / core_time).alias("used_share"),
    )


def cluster_use_by_run(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Show how much of its cores' time each finished run used, and how long it waited for one last task."""
    return cluster_use(lines if lines is not None else read_run_log_lines(spark, root))
