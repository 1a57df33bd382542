"""Writers: Parquet and CSV outputs that replace earlier output at their path."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what an earlier run wrote there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` was written to its end: Spark then leaves a success marker."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def latest_version(spark: SparkSession, table: str) -> int:
    """Number of the newest whole ``version=N`` folder of ``table``, 0 if there is none.

    Numbers come from the file listing, so no data is read to find them. A version whose write was
    broken off has no success marker; the next write replaces it.
    """
    try:
        files = spark.read.parquet(table).inputFiles()
    except AnalysisException:
        return 0
    found = {int(m.group(1)) for f in files if (m := re.search(r"/version=([0-9]+)/", f))}
    return next((n for n in sorted(found, reverse=True) if is_complete(spark, f"{table}/version={n}")), 0)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header at ``path``, replacing earlier output.

    Parent folders are created as needed; white space inside fields is kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV with a header; with ``schema`` the types are declared, else inferred."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, so later steps reuse it."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def export_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each table unchanged to ``{root}/{name}`` as Parquet, replacing earlier output.

    Returns ``table_name``, ``row_count`` counted from the written folders, so the listing
    reflects what actually landed.
    """
    root = root.rstrip("/")
    for name, df in tables.items():
        write_parquet(df, f"{root}/{name}")
    parts = [
        spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
