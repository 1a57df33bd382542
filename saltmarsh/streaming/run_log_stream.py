"""The per-stage event-log summary, kept current while logs are still being written.

New chunks of raw event-log lines (``app_id``, ``line_no``, ``line``) land as Parquet
files, in any order. For every micro-batch ``N`` a Structured Streaming query:

1. drops lines already seen: copies within the batch, and lines whose number lies in a
   range that earlier batches recorded in ``seen``; a late line lies in none and counts,
2. sets aside the remaining lines that are not valid JSON in ``bad_lines/batch_id=N``,
3. writes the task-end records to ``records/batch_id=N``, their per-stage partial sums to
   ``partials/batch_id=N`` and the ranges of line numbers to ``seen/batch_id=N`` (dynamic
   partition overwrite).

``read_summary`` adds up the partial sums, so no table is ever replaced under its readers.

Exactly once. The checkpoint records which files each batch read; a batch re-run after a
failure overwrites its own ``batch_id`` partitions and compares only against earlier
batches, so a restart at any point gives the same final summary. Lines that arrive about in
order make few ranges, so what is read back stays far smaller than the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltmarsh.operators import run_log
from saltmarsh.sources.run_logs import RAW_LINE_SCHEMA

SUM_COLUMNS = ("tasks", "failed_tasks", "run_time_ms", "disk_bytes_spilled", "shuffle_records_read", "shuffle_bytes_written")
# Ranges of seen lines end at multiples of this, so a long log spreads over many tasks.
BLOCK_LINES = 100_000


def _paths(work_dir: str) -> dict[str, str]:
    w = work_dir.rstrip("/")
    return {name: f"{w}/{name}" for name in ("checkpoint", "bad_lines", "records", "partials", "seen")}


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    try:
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException:  # first batch: nothing recorded yet
        return None


def line_ranges(lines: DataFrame, log: Sequence[str] = ("app_id",)) -> DataFrame:
    """Runs of consecutive line numbers of each log: the columns ``log``, ``block, first_line, last_line``.

    ``lines`` holds each line once.
    """
    blocks = lines.select(*log, "line_no", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"))
    place = F.row_number().over(Window.partitionBy(*log, "block").orderBy("line_no"))
    runs = blocks.withColumn("run", F.col("line_no") - place).groupBy(*log, "block", "run")
    return runs.agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")).drop("run")


def new_lines(batch: DataFrame, seen: DataFrame | None, log: Sequence[str] = ("app_id",)) -> DataFrame:
    """One copy of each line of ``batch`` that lies in no range of ``seen``."""
    lines = batch.dropDuplicates([*log, "line_no"])
    if seen is None:
        return lines
    ranges = seen.select(F.struct(*log).alias("__log"), "block", "first_line", "last_line")
    inside = (
        F.struct(*log).eqNullSafe(F.col("__log"))
        & (F.floor(F.col("line_no") / BLOCK_LINES) == F.col("block"))
        & F.col("line_no").between(F.col("first_line"), F.col("last_line"))
    )
    return lines.join(ranges, inside, "left_anti")


def _process_batch(paths: dict[str, str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = new_lines(batch, _earlier(batch.sparkSession, paths["seen"], batch_id)).persist()
        try:
            _write_batch(run_log.bad_lines(lines), paths["bad_lines"], batch_id)
            records = run_log.task_records(lines, dedupe=False).persist()
            _write_batch(records, paths["records"], batch_id)
            _write_batch(run_log.stage_summary(records), paths["partials"], batch_id)
            records.unpersist()
            _write_batch(line_ranges(lines), paths["seen"], batch_id)
        finally:
            lines.unpersist()

    return handle


def start_run_log_stream(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over ``landing_dir``; state and tables live under ``work_dir``."""
    paths = _paths(work_dir)
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(_process_batch(paths))
        .option("checkpointLocation", paths["checkpoint"])
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


SUMMARY_SCHEMA = (
    "app_id string, stage_id int, stage_attempt_id int, tasks bigint, failed_tasks bigint, run_time_ms bigint, "
    "disk_bytes_spilled bigint, shuffle_records_read bigint, shuffle_bytes_written bigint"
)


def read_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current per-stage summary of a stream working under ``work_dir`` (empty before
    any task-end record has arrived)."""
    try:
        partials = spark.read.parquet(_paths(work_dir)["partials"])
    except AnalysisException:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return partials.groupBy(*run_log.STAGE_KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in SUM_COLUMNS])
