"""Session-level helpers: the shared folder for written tables, and size-checked broadcasts."""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Optional override for where jobs write their result tables.
OUTPUT_KEY = "spark.saltmarsh.outputDir"
# Where a local session with no checkpoint folder records the folder it was given.
LOCAL_DIR_KEY = "spark.saltmarsh.localSharedDir"
# Largest dimension (in rows) that jobs will ship whole to every task.
DEFAULT_BROADCAST_ROWS = 100_000
# Rows that one task of a join or aggregation should get, and from how many such shares on a table counts as large.
TASK_ROWS, LARGE_SHARES = 250_000, 8


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage (HDFS, S3, ...). Only a local session
    with no setting gets a fresh folder of its own, which is then registered as the
    session's checkpoint folder so ``DataFrame.checkpoint()`` works too.
    """
    path = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.conf.get(LOCAL_DIR_KEY, None)
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="saltmarsh-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set(LOCAL_DIR_KEY, path)
    return path


def output_path(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's written tables: ``spark.saltmarsh.outputDir`` or the shared folder."""
    root = spark.conf.get(OUTPUT_KEY, None) or f"{shared_dir(spark)}/saltmarsh-output"
    return "/".join([root.rstrip("/"), *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run's intermediate tables."""
    return f"{shared_dir(spark)}/saltmarsh-scratch/{name}-{uuid.uuid4().hex[:12]}"


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def rows_within(frames: list[DataFrame], max_rows: int) -> list[bool]:
    """For each frame, whether it has at most ``max_rows`` rows; one small job for all.

    Each frame contributes at most ``max_rows + 1`` rows to the count, so the check reads
    no more than that from any input.
    """
    if not frames:
        return []
    parts = [
        df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        for i, df in enumerate(frames)
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {row["i"]: row["n"] for row in union.collect()}
    return [counts[i] <= max_rows for i in range(len(frames))]


def bounded_broadcasts(frames: list[DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """``bounded_broadcast`` for several frames, checked together in one job."""
    return [F.broadcast(df) if ok else df for df, ok in zip(frames, rows_within(frames, max_rows))]


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if its row count is proven to be within ``max_rows``.

    Beyond the bound the frame is returned unmarked and the planner falls back to a
    shuffle join, so a dimension that unexpectedly grows never lands whole on every task.
    """
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def partitions_for(table: DataFrame) -> int | None:
    """In how many partitions a large ``table`` gives each task about ``TASK_ROWS`` rows; None for a small one.

    Spark merges shuffle partitions until they hold enough compressed bytes. A few columns in order compress
    so well that a task then gets many millions of rows, more the larger the table is. It keeps a
    number of partitions that is given. Counting the rows of a Parquet table reads only its footers.
    """
    rows = table.count()
    if rows <= LARGE_SHARES * TASK_ROWS:
        return None
    # With fewer than the session's own number, a join would deal the table out again.
    return max(-(-rows // TASK_ROWS), int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")))


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the actions run inside the block, then restore them."""
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
