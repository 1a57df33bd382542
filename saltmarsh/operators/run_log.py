"""Event-log analytics: typed task records and per-application, stage and executor summaries.

Input is raw lines (``app_id``, ``line_no``, ``line``), one JSON event per line. Lines are
parsed with a declared schema (no inference); a line counts as valid only when it is one
complete JSON object. A line stored twice under the same ``app_id`` and ``line_no`` is a
copy and counts once.

Plan notes. Before parsing, lines are pre-filtered with a plain substring test on the
event names a report needs, so most lines are never parsed. Copies are removed after
projecting the few fields a report needs, keyed on (app_id, line_no), which spreads evenly
even when one application holds most lines; aggregates then reduce per task before their
shuffle.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TASK_END = "SparkListenerTaskEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"

CORRUPT = "_corrupt_record"
HOUR_MS = 3_600_000

# Declared schema of the event fields the reports read. Names are the event-log JSON keys.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("Event", T.StringType()),
        T.StructField("Timestamp", T.LongType()),
        T.StructField("App Name", T.StringType()),
        T.StructField("App ID", T.StringType()),
        T.StructField("Stage ID", T.IntegerType()),
        T.StructField("Stage Attempt ID", T.IntegerType()),
        T.StructField("Task Type", T.StringType()),
        T.StructField("Executor Info", T.StructType([T.StructField("Total Cores", T.LongType())])),
        T.StructField("Task End Reason", T.StructType([T.StructField("Reason", T.StringType())])),
        T.StructField(
            "Task Info",
            T.StructType(
                [
                    T.StructField("Task ID", T.LongType()),
                    T.StructField("Index", T.IntegerType()),
                    T.StructField("Attempt", T.IntegerType()),
                    T.StructField("Launch Time", T.LongType()),
                    T.StructField("Executor ID", T.StringType()),
                    T.StructField("Host", T.StringType()),
                    T.StructField("Finish Time", T.LongType()),
                    T.StructField("Failed", T.BooleanType()),
                    T.StructField("Killed", T.BooleanType()),
                ]
            ),
        ),
        T.StructField(
            "Task Metrics",
            T.StructType(
                [
                    T.StructField("Executor Run Time", T.LongType()),
                    T.StructField("Disk Bytes Spilled", T.LongType()),
                    T.StructField(
                        "Shuffle Read Metrics", T.StructType([T.StructField("Total Records Read", T.LongType())])
                    ),
                    T.StructField(
                        "Shuffle Write Metrics", T.StructType([T.StructField("Shuffle Bytes Written", T.LongType())])
                    ),
                ]
            ),
        ),
        T.StructField(
            "Stage Info",
            T.StructType(
                [
                    T.StructField("Stage ID", T.IntegerType()),
                    T.StructField("Stage Attempt ID", T.IntegerType()),
                    T.StructField("Stage Name", T.StringType()),
                    T.StructField("Number of Tasks", T.IntegerType()),
                    T.StructField("Completion Time", T.LongType()),
                ]
            ),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def event_schema(*fields: str) -> T.StructType:
    """The declared event schema cut down to ``Event`` and the top-level ``fields`` a report
    reads (plus the corrupt-record column). Parsing skips every other field, and a line's
    validity then depends only on its JSON syntax."""
    keep = {"Event", CORRUPT, *fields}
    return T.StructType([f for f in EVENT_SCHEMA.fields if f.name in keep])


TASK_END_FIELDS = ("Stage ID", "Stage Attempt ID", "Task End Reason", "Task Info", "Task Metrics")

def _mentions(line: Column, events: Sequence[str]) -> Column:
    cond = F.lit(False)
    for e in events:
        cond = cond | line.contains(e)
    return cond


def parse_lines(
    lines: DataFrame, events: Sequence[str] | None = None, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse raw lines with the declared schema; adds ``ev`` (struct) and ``valid`` (bool).

    ``events`` pre-filters lines by a substring test on the event names, so lines of other
    events skip JSON parsing; ``fields`` names the top-level fields to parse besides
    ``Event``. A line is valid when it is exactly one JSON object.
    """
    line = F.col("line")
    if events:
        lines = lines.where(_mentions(line, events))
    # As the only element of an array, a line is valid if it is one object with nothing around it.
    alone = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<struct<Event: string>>", _STRICT_JSON)
    valid = F.coalesce((F.size(alone) == 1) & alone[0].isNotNull(), F.lit(False))
    # Fields are parsed apart: one of an unexpected type is NULL and leaves the line valid.
    return lines.withColumn("ev", F.from_json(line, event_schema(*fields), _JSON_OPTIONS)).withColumn("valid", valid)


def bad_lines(lines: DataFrame, log: Sequence[str] = ("app_id",)) -> DataFrame:
    """Distinct lines that are not one complete JSON object, text unchanged.

    A line is identified by its number and the columns ``log``, which are returned too.
    """
    parsed = parse_lines(lines)
    return parsed.where(~F.col("valid")).select(*log, "line_no", "line").dropDuplicates([*log, "line_no"])


def _field(*path: str) -> Column:
    c = F.col("ev")
    for p in path:
        c = c.getField(p)
    return c


def task_records(lines: DataFrame, dedupe: bool = True, log: Sequence[str] = ("app_id",)) -> DataFrame:
    """One typed row per task-end event (repeated lines once, invalid lines skipped).

    A line is identified by its number and the columns ``log``, which are returned too.
    """
    parsed = parse_lines(lines, [TASK_END], TASK_END_FIELDS)
    ends = parsed.where(F.col("valid") & (_field("Event") == TASK_END))

    def info(name: str) -> Column:
        return _field("Task Info", name)

    def metrics(*path: str) -> Column:
        return _field("Task Metrics", *path)

    out = ends.select(
        *log,
        "line_no",
        _field("Stage ID").alias("stage_id"),
        _field("Stage Attempt ID").alias("stage_attempt_id"),
        info("Task ID").alias("task_id"),
        info("Index").alias("task_index"),
        info("Attempt").alias("task_attempt"),
        info("Executor ID").alias("executor_id"),
        info("Launch Time").alias("launch_time_ms"),
        info("Finish Time").alias("finish_time_ms"),
        info("Failed").alias("failed"),
        _field("Task End Reason", "Reason").alias("end_reason"),
        metrics("Executor Run Time").alias("run_time_ms"),
        metrics("Disk Bytes Spilled").alias("disk_bytes_spilled"),
        metrics("Shuffle Read Metrics", "Total Records Read").alias("shuffle_records_read"),
        metrics("Shuffle Write Metrics", "Shuffle Bytes Written").alias("shuffle_bytes_written"),
    )
    return out.dropDuplicates([*log, "line_no"]) if dedupe else out


def _task_sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("tasks"),
        F.count(F.when(F.col("failed"), 1)).alias("failed_tasks"),
        F.sum("run_time_ms").alias("run_time_ms"),
        F.sum("disk_bytes_spilled").alias("disk_bytes_spilled"),
        F.sum("shuffle_records_read").alias("shuffle_records_read"),
        F.sum("shuffle_bytes_written").alias("shuffle_bytes_written"),
    ]


STAGE_KEYS = ("app_id", "stage_id", "stage_attempt_id")


def stage_summary(records: DataFrame, keys: Sequence[str] = STAGE_KEYS) -> DataFrame:
    """Per (app_id, stage_id, stage_attempt_id): tasks, failures, run time, spill and shuffle."""
    return records.groupBy(*keys).agg(*_task_sums())


def executor_load(records: DataFrame) -> DataFrame:
    """Per (app_id, executor_id): tasks, failures, run time, spill and shuffle bytes written."""
    return records.groupBy("app_id", "executor_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count(F.when(F.col("failed"), 1)).alias("failed_tasks"),
        F.sum("run_time_ms").alias("run_time_ms"),
        F.sum("disk_bytes_spilled").alias("disk_bytes_spilled"),
        F.sum("shuffle_bytes_written").alias("shuffle_bytes_written"),
    )


def stage_task_skew(records: DataFrame) -> DataFrame:
    """Per stage attempt: tasks, longest and lower-median run time, and their ratio.

    The lower median is the value at position ceil(n/2) in ascending order, computed
    exactly: run times are first counted per (stage attempt, run time), map-side, then one
    window per stage attempt, ordered by run time, gives the running count; the median is
    the run time where that count first reaches ceil(n/2). The window sorts with spilling,
    so a stage with very many tasks never has to fit in memory.
    """
    timed = records.where(F.col("run_time_ms").isNotNull())
    hist = timed.groupBy(*STAGE_KEYS, "run_time_ms").agg(F.count(F.lit(1)).alias("c"))
    stage = Window.partitionBy(*STAGE_KEYS)
    upto = stage.orderBy("run_time_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        *STAGE_KEYS,
        "run_time_ms",
        "c",
        F.sum("c").over(stage).alias("tasks"),
        F.max("run_time_ms").over(stage).alias("max_run_ms"),
        F.sum("c").over(upto).alias("cum"),
    )
    half = F.ceil(F.col("tasks") / F.lit(2))
    median = ranked.where((F.col("cum") >= half) & (F.col("cum") - F.col("c") < half))
    ratio = F.when(F.col("run_time_ms") != 0, F.col("max_run_ms").cast("double") / F.col("run_time_ms"))
    return median.select(
        *STAGE_KEYS,
        F.col("tasks").cast("bigint").alias("tasks"),
        "max_run_ms",
        F.col("run_time_ms").alias("median_run_ms"),
        ratio.alias("skew_ratio"),
    )


def stage_task_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stage attempt: exact min and max and approximate 25th, 50th and 75th percentile run times.

    ``percentile_approx`` keeps a bounded summary per group, with rank error at most
    n / ``accuracy``, and returns values that occur in the data.
    """
    timed = records.where(F.col("run_time_ms").isNotNull())
    q = F.percentile_approx("run_time_ms", [0.25, 0.5, 0.75], accuracy)
    agg = timed.groupBy(*STAGE_KEYS).agg(
        F.min("run_time_ms").alias("min_run_ms"), q.alias("q"), F.max("run_time_ms").alias("max_run_ms")
    )
    return agg.select(
        *STAGE_KEYS,
        "min_run_ms",
        F.col("q")[0].cast("bigint").alias("p25_run_ms"),
        F.col("q")[1].cast("bigint").alias("p50_run_ms"),
        F.col("q")[2].cast("bigint").alias("p75_run_ms"),
        "max_run_ms",
    )


def failed_tasks(records: DataFrame) -> DataFrame:
    """Failed task attempts, with ``recovered`` when the same task index later succeeded.

    ``recovered`` is true when the same (app_id, stage_id, task_index) has a record with
    Failed false in any stage attempt. Failures are few, so successes are first reduced to
    those of tasks that failed.
    """
    task = ("app_id", "stage_id", "task_index")
    failed = records.where(F.col("failed"))
    succeeded = records.where(~F.col("failed")).select(*[F.col(c).alias(f"__{c}") for c in task])
    same = functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in task])
    recovered = succeeded.join(failed.select(*task), same, "left_semi").distinct().withColumn("__ok", F.lit(True))
    return failed.join(recovered, same, "left").withColumn("recovered", F.col("__ok").isNotNull()).select(
        "app_id",
        "line_no",
        "stage_id",
        "stage_attempt_id",
        "task_id",
        "task_index",
        "executor_id",
        "end_reason",
        "recovered",
    )


def slowest_tasks(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` task attempts with the longest run time, ranked (ties: app_id, line_no)."""
    order = [F.col("run_time_ms").desc(), F.col("app_id").asc(), F.col("line_no").asc()]
    top = records.where(F.col("run_time_ms").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank",
        "app_id",
        "line_no",
        "stage_id",
        "stage_attempt_id",
        "task_index",
        "executor_id",
        "run_time_ms",
        "disk_bytes_spilled",
    ).orderBy("rank")


def application_runs(lines: DataFrame) -> DataFrame:
    """One row per application: name, start, end, duration, finished flag, task count, last line.

    Only valid JSON lines count, but an application without any still has its row. Start and
    name come from the first application-start line, the end from the last application-end line.
    """
    parsed = parse_lines(lines, fields=("App Name", "Timestamp"))
    parsed = parsed.withColumn("ev", F.when(F.col("valid"), F.col("ev")))
    events = parsed.select(
        "app_id",
        "line_no",
        "valid",
        _field("Event").alias("event"),
        _field("App Name").alias("app_name"),
        _field("Timestamp").alias("ts"),
    ).dropDuplicates(["app_id", "line_no"])
    start = F.min(F.when(F.col("event") == APP_START, F.struct("line_no", "app_name", "ts")))
    end = F.max(F.when(F.col("event") == APP_END, F.struct("line_no", "ts")))
    agg = events.groupBy("app_id").agg(
        start.alias("start"),
        end.alias("end"),
        F.count(F.when(F.col("event") == TASK_END, 1)).alias("task_count"),
        F.max(F.when(F.col("valid"), F.col("line_no"))).alias("last_line_no"),
    )
    return agg.select(
        "app_id",
        F.col("start.app_name").alias("app_name"),
        F.col("start.ts").alias("start_ms"),
        F.col("end.ts").alias("end_ms"),
        F.col("end").isNotNull().alias("finished"),
        (F.col("end.ts") - F.col("start.ts")).alias("duration_ms"),
        "task_count",
        "last_line_no",
    )


def stage_retries(lines: DataFrame) -> DataFrame:
    """Attempts of stages that were submitted more than once, with their tasks and failures.

    One parse of the relevant lines feeds a single aggregation per stage attempt; a small
    window over each stage's attempts then keeps stages with two or more.
    """
    fields = ("Stage ID", "Stage Attempt ID", "Stage Info", "Task Info")
    parsed = parse_lines(lines, [TASK_END, STAGE_SUBMITTED, STAGE_COMPLETED], fields).where(F.col("valid"))
    event = _field("Event")
    rows = parsed.where(event.isin(TASK_END, STAGE_SUBMITTED, STAGE_COMPLETED)).select(
        "app_id",
        "line_no",
        event.alias("event"),
        F.coalesce(_field("Stage ID"), _field("Stage Info", "Stage ID")).alias("stage_id"),
        F.coalesce(_field("Stage Attempt ID"), _field("Stage Info", "Stage Attempt ID")).alias("stage_attempt_id"),
        _field("Task Info", "Failed").alias("failed"),
    ).dropDuplicates(["app_id", "line_no"])
    per_attempt = rows.groupBy(*STAGE_KEYS).agg(
        F.max(F.col("event") == STAGE_SUBMITTED).alias("submitted"),
        F.max(F.col("event") == STAGE_COMPLETED).alias("completed"),
        F.count(F.when(F.col("event") == TASK_END, 1)).alias("tasks"),
        F.count(F.when((F.col("event") == TASK_END) & F.col("failed"), 1)).alias("failed_tasks"),
    )
    submitted = per_attempt.where(F.col("submitted"))
    attempts = F.count(F.lit(1)).over(Window.partitionBy("app_id", "stage_id"))
    return (
        submitted.withColumn("attempts", attempts)
        .where(F.col("attempts") >= 2)
        .select(*STAGE_KEYS, "tasks", "failed_tasks", "completed")
    )


def worker_load_by_hour(lines: DataFrame) -> DataFrame:
    """Per host and hour: summed task time, most tasks at once and the number of applications.

    A task runs from its launch up to, not including, its finish, and is cut at full hours. Tasks
    without host, launch or finish, or that finish no later than they launch, are left out.
    """
    parsed = parse_lines(lines, [TASK_END], ("Task Info",))
    tasks = parsed.where(F.col("valid") & (_field("Event") == TASK_END)).select(
        "app_id",
        "line_no",
        _field("Task Info", "Host").alias("host"),
        _field("Task Info", "Launch Time").alias("start"),
        _field("Task Info", "Finish Time").alias("end"),
    )
    tasks = tasks.dropDuplicates(["app_id", "line_no"]).where("host IS NOT NULL AND start < end")
    hours = F.expr(f"explode(sequence(start - pmod(start, {HOUR_MS}), end - 1, {HOUR_MS}L))")
    parts = tasks.withColumn("hour_start_ms", hours).select(
        "app_id",
        "host",
        "hour_start_ms",
        F.greatest("start", "hour_start_ms").alias("start"),
        F.least("end", F.col("hour_start_ms") + HOUR_MS).alias("end"),
    )
    key = ["host", "hour_start_ms"]
    totals = parts.groupBy(*key, "app_id").agg(F.sum(F.col("end") - F.col("start")).alias("busy_ms"))
    totals = totals.groupBy(*key).agg(F.sum("busy_ms").alias("busy_ms"), F.count("app_id").alias("applications"))
    # Tasks that start less tasks that end, per millisecond; their running sum is what runs then.
    changes = parts.select(*key, F.expr("stack(2, start, 1L, end, -1L) AS (at, change)"))
    changes = changes.groupBy(*key, "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy(*key).orderBy("at"))
    peaks = changes.withColumn("running", running).groupBy(*key).agg(F.max("running").alias("peak_tasks"))
    return totals.join(peaks, key).select(*key, "busy_ms", "peak_tasks", "applications")
