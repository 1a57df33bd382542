"""Building deliberately skewed data sets, to study and test skew handling.

The skewed set is the bag union of: every row of a hot key repeated ``multiplier`` times, the
first ``cold_rows`` rows of the other (non-NULL) keys in a fixed order, and copies of the
first ``relabel_rows`` of those under a new key. Rows with a NULL key fail both the hot and
the cold test and are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltmarsh.functions.draws import uniform_unit

# Order of cold rows: the line identity, then price (NULL last). Further columns only break
# ties between rows that are otherwise interchangeable, so every run picks the same rows.
COLD_ORDER = ("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice")
TIE_BREAKERS = ("l_discount", "n_regionkey", "r_regionkey")


def _ordering(df: DataFrame, order: Sequence[str]) -> list[Column]:
    cols = [c for c in (*order, *TIE_BREAKERS) if c in df.columns]
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return [F.col(c).asc_nulls_last() for c in seen]


def filter_hot_key(df: DataFrame, key: str = "r_name", value: str = "ASIA") -> DataFrame:
    """Rows whose key equals ``value`` (exact, case-sensitive)."""
    return df.where(F.col(key) == F.lit(value))


def filter_cold_keys(df: DataFrame, key: str = "r_name", value: str = "ASIA") -> DataFrame:
    """Rows whose key is not NULL and differs from ``value``."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != F.lit(value)))


def first_rows(df: DataFrame, n: int, order: Sequence[str] = COLD_ORDER) -> DataFrame:
    """The first ``n`` rows in a fixed order (all if fewer).

    Plans as a per-partition top-n and a merge of at most n rows per partition, so it
    never sorts the whole input.
    """
    return df.orderBy(*_ordering(df, order)).limit(n)


def with_position(df: DataFrame, order: Sequence[str] = COLD_ORDER, name: str = "position") -> DataFrame:
    """Number a small, already-limited frame 1..n in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_ordering(df, order))).cast("int"))


def relabel_key(df: DataFrame, key: str = "r_name", value: str = "AUSTRALIA") -> DataFrame:
    """Overwrite ``key`` with a constant; every other column stays as it was."""
    return df.withColumn(key, F.lit(value))


def replicate_rows(df: DataFrame, multiplier: int = 3, copy_col: str | None = None) -> DataFrame:
    """Repeat each row ``max(multiplier, 1)`` times, reading the input once.

    With ``copy_col`` the copy number (0-based) is kept, so copies can be told apart.
    """
    m = max(int(multiplier), 1)
    if m == 1 and copy_col is None:
        return df
    name = copy_col or "__copy"
    out = df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    return out if copy_col else out.drop(name)


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def inject_skew(
    df: DataFrame,
    key: str = "r_name",
    hot_value: str = "ASIA",
    multiplier: int = 3,
    new_key: str = "AUSTRALIA",
    cold_rows: int = 50,
    relabel_rows: int = 5,
    order: Sequence[str] = COLD_ORDER,
    copy_col: str | None = None,
) -> DataFrame:
    """Hot rows x ``max(multiplier, 1)``, the first ``cold_rows`` cold rows, and copies of the
    first ``relabel_rows`` of those with ``key`` set to ``new_key``.

    Row count: ``max(m, 1) * H + min(C, cold_rows) + min(C, relabel_rows)``. With
    ``copy_col``, a 0-based copy number is added (0 for cold and relabelled rows) so that
    repeated hot rows can be told apart, for example when salting.
    """
    copy_name = copy_col or "__copy"
    hot = replicate_rows(filter_hot_key(df, key, hot_value), multiplier, copy_name)
    # The cold rows are found once; the first of them come out a second time, under the new key.
    cold = with_position(first_rows(filter_cold_keys(df, key, hot_value), cold_rows, order), order, "__position")
    keys = F.when(F.col("__position") <= relabel_rows, F.array(F.col(key), F.lit(new_key))).otherwise(F.array(F.col(key)))
    cold = cold.withColumn("__key", F.explode(keys)).withColumn(key, F.col("__key")).drop("__key", "__position")
    out = union_all(cold.withColumn(copy_name, F.lit(0)), hot)
    return out if copy_col else out.drop(copy_name)


def number_copies(df: DataFrame, name: str = "copy_number", partitions: int | None = None) -> DataFrame:
    """The same rows with a number from 1 that tells exact copies of a row apart.

    Copies are counted where they meet and expanded again, so the numbers don't depend on how
    the input is split into tasks, and hash draws over them are independent. ``partitions`` sets in how
    many tasks copies meet (default: as Spark plans it).
    """
    df = df if partitions is None else df.repartition(partitions, *df.columns)
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return counted.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))).alias(name))


def sample_rows(df: DataFrame, fraction: float, seed: int, id_cols: Sequence[str] | None = None) -> DataFrame:
    """A repeatable Bernoulli sample without replacement.

    Each row is kept when a hash of ``seed`` and its ``id_cols`` (default: all columns)
    falls below ``fraction``, so the same seed keeps the same rows however the input is
    split into tasks. Exact copies hash alike; ``number_copies`` before
    tells them apart.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    cols = list(id_cols) if id_cols else df.columns
    return df.where(uniform_unit(seed, *cols) < F.lit(fraction))
