"""Diagnostics: row counts, schemas, join losses, partition placement and heavy keys.

Every report is a lazy DataFrame; none gathers table data on the driver. Where one row of
table-wide totals must meet many rows, each total is attached as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: the number of rows, repeated rows included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row ``totals`` frame to every row of ``df``.

    The totals row is one scalar subquery (a struct of all its columns): computed once,
    then used like a constant, so no join (and no cross join) is planned.
    """
    packed = totals.select(F.struct(*totals.columns).alias("__totals")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in totals.columns])


def partition_distribution(df: DataFrame, name: str = "row_count") -> DataFrame:
    """Rows per physical partition of ``df`` (empty partitions absent), by partition id."""
    return (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy("partition_id")
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_count`` for several tables, computed in one job."""
    parts = [row_count(df).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): name, 1-based position and simple type name."""
    rows = [
        (name, field.name, pos, field.dataType.simpleString())
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    schema = "table_name string, column_name string, position int, data_type string"
    return spark.createDataFrame(rows, schema)


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: position, type and the table's row count (on every row)."""
    cols = schema_rows(spark, tables)
    counts = table_counts(tables)
    return cols.join(F.broadcast(counts), on="table_name").select(
        "table_name", "column_name", "position", "data_type", "row_count"
    )


def weighted_join_loss(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows after each step of the enrichment, without building the joined lines.

    Each order is weighted by its number of lines (lines grouped by order key), and the
    weight is carried through the joins to buyers, nations and regions; the sum of weights
    after a step is the row count of the line-level join up to that step. Bag semantics
    hold: every matching combination counts. The lines are shuffled once, reduced to one
    row per order key.
    """
    from saltmarsh.runtime import bounded_broadcasts

    lines, orders = tables["lines"], tables["orders"]
    customers, nations, regions = tables["customers"], tables["nations"], tables["regions"]
    per_order = lines.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("w"))
    s2 = per_order.join(orders, per_order["l_orderkey"] == orders["o_orderkey"]).select("o_custkey", "w")
    s3 = s2.join(customers, s2["o_custkey"] == customers["c_custkey"]).select("c_nationkey", "w")
    nat, reg = bounded_broadcasts([nations, regions])
    s4 = s3.join(nat, s3["c_nationkey"] == nat["n_nationkey"]).select("n_regionkey", "w")
    s5 = s4.join(reg, s4["n_regionkey"] == reg["r_regionkey"]).select("w")

    def total(df: DataFrame, step: int, name: str, weighted: bool = True) -> DataFrame:
        measure = F.coalesce(F.sum("w"), F.lit(0)) if weighted else F.count(F.lit(1))
        return df.agg(measure.cast("bigint").alias("rows_out")).select(
            F.lit(step).alias("step"), F.lit(name).alias("step_name"), "rows_out"
        )

    out = total(lines, 1, "lineitems", weighted=False)
    for step, name, df in ((2, "orders", s2), (3, "buyers", s3), (4, "nations", s4), (5, "regions", s5)):
        out = out.unionByName(total(df, step, name))
    prev = F.lag("rows_out").over(Window.orderBy("step"))
    return out.withColumn("rows_lost", F.coalesce(prev - F.col("rows_out"), F.lit(0)).cast("bigint")).orderBy("step")


def key_frequencies(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``key`` (NULL is a value) with share and skew factor.

    ``share`` = rows / total rows; ``skew_factor`` = rows / (total rows / distinct values).
    Ranked by count descending, then value ascending. Map-side partial aggregation reduces
    a hot value to one row per task before the shuffle.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    totals = counts.agg(
        F.sum("row_count").cast("double").alias("__total"), F.count(F.lit(1)).cast("double").alias("__distinct")
    )
    order = [F.col("row_count").desc(), F.col(key).asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    out = attach_totals(ranked, totals)
    return out.select(
        "rank",
        key,
        "row_count",
        (F.col("row_count") / F.col("__total")).alias("share"),
        (F.col("row_count") / (F.col("__total") / F.col("__distinct"))).alias("skew_factor"),
    ).orderBy("rank")


def _misra_gries(key: str, key_type: T.DataType, capacity: int):
    """Per-partition Misra-Gries summary over Arrow batches (vectorised with pyarrow).

    Keeps at most ``capacity`` counters. Each time the merged counts exceed the capacity,
    the (capacity+1)-th largest count is subtracted from all and non-positive counters are
    dropped; the total subtracted (``decrement``) bounds the undercount of every key, and
    is at most rows / (capacity + 1).
    """
    arrow_type = to_arrow_type(key_type)

    def summarise(batches):
        summary = None
        decrement = 0
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            if batch.num_rows == 0:
                continue
            counts = pc.value_counts(batch.column(0))
            table = pa.table({"key": counts.field("values"), "mg": counts.field("counts").cast(pa.int64())})
            if summary is not None:
                merged = pa.concat_tables([summary, table]).group_by("key").aggregate([("mg", "sum")])
                table = pa.table({"key": merged.column("key"), "mg": merged.column("mg_sum")})
            if table.num_rows > capacity:
                order = pc.sort_indices(table, sort_keys=[("mg", "descending")])
                cut = table.column("mg").take(order.slice(capacity, 1))[0].as_py()
                decrement += cut
                mg = pc.subtract(table.column("mg"), pa.scalar(cut, pa.int64()))
                table = pa.table({"key": table.column("key"), "mg": mg}).filter(pc.greater(mg, 0))
            summary = table
        if summary is None:
            keys = pa.array([], type=arrow_type)
            counts = pa.array([], type=pa.int64())
        else:
            keys = summary.column("key").combine_chunks().cast(arrow_type)
            counts = summary.column("mg").combine_chunks()
        n = len(keys)
        yield pa.RecordBatch.from_pydict(
            {
                "kind": pa.array(["item"] * n + ["meta"], pa.string()),
                "key": pa.concat_arrays([keys, pa.nulls(1, type=arrow_type)]),
                "mg": pa.concat_arrays([counts, pa.array([0], pa.int64())]),
                "decrement": pa.array([0] * n + [decrement], pa.int64()),
                "rows": pa.array([0] * n + [rows], pa.int64()),
            }
        )

    return summarise


def heavy_hitters(df: DataFrame, key: str, threshold: float = 0.01, capacity: int = 2000) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows, with over-estimated counts, in one pass.

    Every task summarises its rows with a Misra-Gries sketch of ``capacity`` counters; the
    summaries (at most ``capacity`` rows per task) are checkpointed, so the data is read
    once, and merged with a Spark aggregation. A
    key's estimate is the sum of its counters plus every task's decrement, so it is never
    below the true count and exceeds it by at most rows / (capacity + 1). Every key with
    at least ``threshold`` of the rows is reported; with the default capacity, no key
    below ``threshold - 0.0005`` of the rows is. Output: ``key``, ``est_count``,
    ``est_share``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    key_type = df.schema[key].dataType
    out_schema = T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("key", key_type),
            T.StructField("mg", T.LongType()),
            T.StructField("decrement", T.LongType()),
            T.StructField("rows", T.LongType()),
        ]
    )
    from saltmarsh.runtime import shared_dir

    shared_dir(df.sparkSession)  # the summaries are checkpointed under the shared folder
    # One pass over the data: the small per-task summaries are materialised once and both
    # the per-key sums and the totals below read them.
    summaries = df.select(key).mapInArrow(_misra_gries(key, key_type, capacity), out_schema).checkpoint()
    meta = summaries.where(F.col("kind") == "meta").agg(
        F.sum("decrement").alias("__decrement"), F.sum("rows").alias("__rows")
    )
    items = summaries.where(F.col("kind") == "item").groupBy("key").agg(F.sum("mg").alias("__mg"))
    est = attach_totals(items, meta).select(
        F.col("key").alias(key),
        (F.col("__mg") + F.col("__decrement")).alias("est_count"),
        "__rows",
    )
    return est.where(F.col("est_count") >= F.lit(threshold) * F.col("__rows")).select(
        key, "est_count", (F.col("est_count") / F.col("__rows")).alias("est_share")
    )


def hot_keys(df: DataFrame, key: str, threshold: float = 0.01, capacity: int = 2000) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows (column ``key``), few enough to broadcast.

    The sketch's estimates are at most 1 / (capacity + 1) of the rows too high, so with twice
    that as the lowest threshold no more than ``capacity + 1`` keys come out.
    """
    if threshold * (capacity + 1) < 2:
        raise ValueError(f"a threshold of {threshold} needs more than {capacity} counters")
    return heavy_hitters(df, key, threshold, capacity).select(key)
