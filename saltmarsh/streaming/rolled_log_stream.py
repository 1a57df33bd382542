"""The per-stage event-log summary over rolled logs, each file counted once it is complete.

The engine rolls the log of a long application into numbered files and goes on writing the last
one. New chunks of lines (``app_id``, ``file_no``, ``line_no``, ``line``) land as Parquet files, in
any order; a rolled file may arrive in several chunks. It is complete when its application has a
file with a higher number, or when it holds the application's end.

A later chunk of any file can complete an earlier one. So no line waits: every micro-batch writes
the partial sums of each rolled file under its own ``batch_id``, and beside them which files it saw
and which of them ended. ``read_rolled_summary`` works out from that small table which files are
complete, and adds up theirs alone. Lines that can't be parsed are treated alike.

A batch that is run again after a failure overwrites its own ``batch_id``, and lines are checked
against the ranges that earlier batches recorded. So neither a restart at any point nor a chunk that
lands twice changes the result, nor does the order of arrival.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltmarsh.operators import run_log
from saltmarsh.streaming.run_log_stream import SUM_COLUMNS, SUMMARY_SCHEMA, _earlier, _write_batch, line_ranges, new_lines

ROLLED_LINES = "app_id string, file_no int, line_no bigint, line string"
LOG = ("app_id", "file_no")


def seen_files(lines: DataFrame) -> DataFrame:
    """The rolled files that ``lines`` belong to: ``app_id, file_no, ended``."""
    ends = run_log.parse_lines(lines, [run_log.APP_END]).where(F.col("valid") & (F.col("ev.Event") == run_log.APP_END))
    marked = lines.select(*LOG, F.lit(False).alias("ended")).unionByName(ends.select(*LOG, F.lit(True).alias("ended")))
    return marked.groupBy(*LOG).agg(F.max("ended").alias("ended"))


def complete_files(files: DataFrame) -> DataFrame:
    """Those of the seen files that nothing more is written to: ``app_id, file_no``."""
    each = files.groupBy(*LOG).agg(F.max("ended").alias("ended"))
    last = F.max("file_no").over(Window.partitionBy("app_id"))
    return each.withColumn("last", last).where(F.col("ended") | (F.col("file_no") < F.col("last"))).select(*LOG)


def _process_batch(work_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = new_lines(batch, _earlier(batch.sparkSession, f"{work_dir}/seen", batch_id), LOG).persist()
        try:
            records = run_log.task_records(lines, dedupe=False, log=LOG)
            _write_batch(run_log.stage_summary(records, [*LOG, *run_log.STAGE_KEYS[1:]]), f"{work_dir}/partials", batch_id)
            _write_batch(run_log.bad_lines(lines, LOG), f"{work_dir}/bad_lines", batch_id)
            _write_batch(seen_files(lines), f"{work_dir}/files", batch_id)
            _write_batch(line_ranges(lines, LOG), f"{work_dir}/seen", batch_id)
        finally:
            lines.unpersist()

    return handle


def start_rolled_log_stream(
    spark: SparkSession, landing_dir: str, work_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the stream over ``landing_dir``; progress and tables live under ``work_dir``."""
    work_dir = work_dir.rstrip("/")
    reader = spark.readStream.schema(ROLLED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(_process_batch(work_dir))
    writer = writer.option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _of_complete_files(spark: SparkSession, work_dir: str, table: str, schema: str) -> DataFrame:
    work_dir = work_dir.rstrip("/")
    try:
        rows = spark.read.parquet(f"{work_dir}/{table}")
        files = complete_files(spark.read.parquet(f"{work_dir}/files"))
    except AnalysisException:  # nothing of the kind has arrived yet
        return spark.createDataFrame([], schema)
    return rows.drop("batch_id").join(files, [*LOG])


def read_rolled_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current summary per application, stage and attempt, over complete files only."""
    partials = _of_complete_files(spark, work_dir, "partials", f"{SUMMARY_SCHEMA}, file_no int")
    return partials.groupBy(*run_log.STAGE_KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in SUM_COLUMNS])


def read_rolled_bad_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """Lines of complete files that are not one JSON object: ``app_id, file_no, line_no, line``."""
    return _of_complete_files(spark, work_dir, "bad_lines", ROLLED_LINES)
