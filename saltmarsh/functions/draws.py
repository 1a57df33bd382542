"""Repeatable random draws.

``rand(seed)`` depends on how rows are split into partitions, so a re-run after a lost
executor or with another file layout would give other values. These draws hash a seed with
columns that identify the row instead, so the same row always gets the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_BUCKETS = 1 << 52
# Rows fall into 2 ** SALT_BITS equal buckets, and each salt takes a range of buckets.
SALT_BITS = 20


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def uniform_int(n: int, seed: int, *cols: str | Column) -> Column:
    """An int in ``0..n-1``, uniform over rows, fixed by ``seed`` and the given columns."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return F.pmod(F.xxhash64(F.lit(seed), *_cols(cols)), F.lit(n)).cast("int")


def uniform_unit(seed: int, *cols: str | Column) -> Column:
    """A double in ``[0, 1)``, uniform over rows, fixed by ``seed`` and the given columns."""
    h = F.pmod(F.xxhash64(F.lit(seed), *_cols(cols)), F.lit(_UNIT_BUCKETS))
    return h.cast("double") / F.lit(float(_UNIT_BUCKETS))


def salt_bucket(seed: int, *cols: str | Column) -> Column:
    """The bucket of a row, from which its salt follows for any number of salts."""
    return F.pmod(F.xxhash64(F.lit(seed), *_cols(cols)), F.lit(1 << SALT_BITS))


def bucket_salt(bucket: Column, n: int | Column) -> Column:
    """The salt in ``0..n-1`` of a bucket; ``n`` is at most ``2 ** SALT_BITS``."""
    if isinstance(n, int) and not 1 <= n <= 1 << SALT_BITS:
        raise ValueError(f"n must be from 1 to {1 << SALT_BITS}")
    n = F.lit(n) if isinstance(n, int) else n
    return F.shiftright(bucket * n.cast("bigint"), SALT_BITS).cast("int")
