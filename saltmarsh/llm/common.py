"""What the corpus operators share: written intermediate tables, bounded samples and Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saltmarsh.runtime import scratch_path, session_conf

# Texts that a task holds as Python objects at once.
STEP_ROWS = 1000
# Most rows and bytes that Spark passes to a Python worker at once while a table is written.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": STEP_ROWS, "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}
# One run of the six ASCII white-space characters.
ASCII_SPACES = r"[\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    only the tasks it was running. Rows pass to Python in batches within ``BATCH_LIMITS``, as an
    executor and its workers each hold whole ones.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    with session_conf(spark, {k: str(v) for k, v in BATCH_LIMITS.items()}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType) -> DataFrame:
    """``df.mapInArrow`` for columns of any name, which Spark can't pass when it holds a dot."""
    names = df.columns
    numbered = lambda n: [f"c{i}" for i in range(n)]

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(b.rename_columns(names) for b in batches):
            yield batch.rename_columns(numbered(batch.num_columns))

    plain = T.StructType([T.StructField(n, f.dataType, f.nullable) for n, f in zip(numbered(len(schema)), schema)])
    return df.toDF(*numbered(len(names))).mapInArrow(renamed, plain).toDF(*schema.names)


def fold(key: Column | str, folds: int) -> Column:
    """Remainder of the CRC-32 of a key's text, which assigns rows to folds; NULL for a NULL key."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key) % folds


def bounded_sample(keys: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``keys``, chosen by the hash of ``key``: the same on every run."""
    return keys.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(rows)


def map_texts(
    df: DataFrame, make: Callable[[], Callable[[list], dict[str, pa.Array]]], added: str, text: str = "text", keep_text: bool = False
) -> DataFrame:
    """Add columns computed from ``text`` in Arrow batches; all other columns pass unchanged.

    ``make()`` runs once a task and returns a function from a list of texts (None for NULL) to
    arrays, one for each column that the DDL string ``added`` declares. ``text`` is dropped
    unless ``keep_text`` is set.
    """
    rest = [c for c in df.columns if keep_text or c != text]
    kept = df.schema if keep_text else df.drop(text).schema
    schema = T.StructType([*kept, *df.sparkSession.createDataFrame([], added).schema])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for whole in batches:
            for start in range(0, whole.num_rows, STEP_ROWS):
                batch = whole.slice(start, STEP_ROWS)
                made = work(batch.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) if c in rest else made[c] for c in names], names=names
                )

    return map_arrow(df, run, schema)
