"""Readers for Spark event logs.

Event logs are JSON lines. They can be read from an event-log folder (as written by
``spark.eventLog.enabled``) or from a table of raw lines with columns ``app_id``,
``line_no`` and ``line``. Both give the same raw-line shape, which
``saltmarsh.operators.run_log`` parses with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saltmarsh.sources.order_book import read_table

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_run_log_lines(spark: SparkSession, root: str, table: str = "run_log_lines") -> DataFrame:
    """Read the raw event-log lines table under ``root`` and check it has the raw-line columns."""
    df = read_table(spark, root, table)
    missing = [f.name for f in RAW_LINE_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RAW_LINE_SCHEMA.fields])


def read_event_log_dir(spark: SparkSession, path: str) -> DataFrame:
    """Read an event-log folder (plain or compressed files) into raw lines.

    ``app_id`` is the application id in the log's file or folder name (the file path when
    there is none). ``line_no`` is 1-based within the application's log. Rolled logs
    (``events_<n>_<app>`` files) are numbered across their files in roll order: each file's
    line count gives its offset, computed on a small per-file table that is joined back.
    Files are read whole, so no line is separated from its number; rolled event-log files
    are bounded by the roll size, so one file fits one task.
    """
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    files = files.select(F.col("_metadata.file_path").alias("file_path"), "value")
    files = files.where(~F.regexp_extract("file_path", r"[^/]*$", 0).startswith("appstatus"))
    app = F.regexp_extract("file_path", r"(app-[0-9]+-[0-9]+|local-[0-9]+|application_[0-9]+_[0-9]+)", 1)
    part = F.regexp_extract("file_path", r"events_([0-9]+)_[^/]*$", 1)
    text = F.regexp_replace("value", r"\r?\n$", "")
    named = files.select(
        F.when(app != "", app).otherwise(F.col("file_path")).alias("app_id"),
        F.when(part != "", part.cast("int")).otherwise(F.lit(0)).alias("part"),
        "file_path",
        F.split(text, "\r?\n").alias("lines"),
    )
    counts = named.select("app_id", "part", "file_path", F.size("lines").alias("n"))
    before = Window.partitionBy("app_id").orderBy("part", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    lines = named.select("app_id", "file_path", F.posexplode("lines").alias("pos", "line"))
    numbered = lines.join(offsets, "file_path")
    return numbered.where(F.col("line") != "").select(
        "app_id", (F.col("offset") + F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )
