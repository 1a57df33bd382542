"""Revenue per country, kept current as daily sales files land.

Daily sales CSV files land in a folder, each arriving whole (or, with
``source_format="parquet"``, Parquet files of raw sales rows: the CSV fields as text plus
``source_file`` and ``line_no``). A Structured Streaming query reads them with the
declared schema and, for every micro-batch ``N``:

1. removes copies of a line within the batch (a line belongs to one sales file, and a
   sales file arrives whole in one batch),
2. writes the batch's per-(file, country) partial totals to ``partials/batch_id=N``,
3. writes the batch's invalid lines, with the reason, to ``quarantine/batch_id=N``,
4. records the files that the batch carried in ``files/batch_id=N``,
5. writes ``totals/batch_id=N`` (one row per country) from ``partials``, taking each sales
   file from the latest batch that carried it. Readers take the latest totals; earlier ones
   stay as they were.

Exactly once. The stream's checkpoint records which files each batch read, so a restart
resumes where it stopped. A batch re-run after a failure overwrites its own ``batch_id``
partition (dynamic partition overwrite), and a sales file that lands again supersedes all
that its earlier version left, even if it has no valid line or none at all any more, so no
line is counted twice and none is skipped. There is no unbounded streaming state: ``partials`` holds one row per file and
country.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltmarsh.operators import sales
from saltmarsh.sources.sales_files import RAW_SALES_SCHEMA, csv_files_to_rows, named_files


def _paths(work_dir: str) -> dict[str, str]:
    w = work_dir.rstrip("/")
    return {name: f"{w}/{name}" for name in ("checkpoint", "files", "partials", "quarantine", "totals")}


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def latest_per_file(df: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of each ``source_file`` from the latest batch that carried that file, by ``files``."""
    latest = files.groupBy("source_file").agg(F.max("batch_id").alias("batch_id"))
    return df.join(latest, ["source_file", "batch_id"], "left_semi")


def _process_batch(paths: dict[str, str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(batch.select("source_file").distinct(), paths["files"], batch_id)
        if "value" in batch.columns:
            batch = csv_files_to_rows(batch)
        lines = sales.classify(sales.distinct_lines(batch)).persist()
        try:
            valid = lines.where(F.col("valid"))
            partials = valid.groupBy("source_file", F.col("country_code").alias("country")).agg(
                F.count(F.lit(1)).alias("input_rows"),
                F.sum("amount_value").cast("decimal(38,2)").alias("revenue"),
            )
            _write_batch(partials, paths["partials"], batch_id)
            bad = lines.where(~F.col("valid")).select(
                "source_file", "line_no", "order_id", "amount", "country", "reason"
            )
            _write_batch(bad, paths["quarantine"], batch_id)
        finally:
            lines.unpersist()
        try:
            partial_table = spark.read.parquet(paths["partials"])
        except AnalysisException:  # nothing valid has landed yet
            return
        current = latest_per_file(partial_table, spark.read.parquet(paths["files"]))
        totals = current.groupBy("country").agg(F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"))
        # A row without a country marks the version, so that totals may also become empty.
        mark = spark.createDataFrame([(None, None)], TOTALS_SCHEMA)
        _write_batch(totals.unionByName(mark), paths["totals"], batch_id)

    return handle


def start_sales_revenue_stream(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    source_format: str = "csv",
    pattern: str = "*.csv",
) -> StreamingQuery:
    """Start the stream over ``landing_dir``; state and tables live under ``work_dir``.

    ``source_format`` is ``csv`` (whole sales CSV files matching ``pattern``, line numbers
    kept) or ``parquet`` (raw sales rows). With ``available_now`` the query processes every
    file present and stops; otherwise it keeps running and picks up new files as they land.
    """
    paths = _paths(work_dir)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_format == "csv":
        files = reader.option("pathGlobFilter", pattern).text(landing_dir, wholetext=True)
        source = named_files(files)
    elif source_format == "parquet":
        source = reader.schema(RAW_SALES_SCHEMA).parquet(landing_dir)
    else:
        raise ValueError(f"unknown source format {source_format!r}")
    writer = source.writeStream.foreachBatch(_process_batch(paths)).option(
        "checkpointLocation", paths["checkpoint"]
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


TOTALS_SCHEMA = "country string, total_revenue decimal(38,2)"


def read_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current per-country totals of a stream working under ``work_dir`` (empty before
    any valid line has arrived)."""
    try:
        versions = spark.read.parquet(_paths(work_dir)["totals"])
    except AnalysisException:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    latest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where((F.col("batch_id") == latest) & F.col("country").isNotNull()).drop("batch_id")


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Invalid lines set aside so far, with the reason (each file from its latest batch)."""
    tables = [spark.read.parquet(_paths(work_dir)[name]) for name in ("quarantine", "files")]
    return latest_per_file(*tables).select("source_file", "line_no", "order_id", "amount", "country", "reason")
