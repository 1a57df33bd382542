import math
from collections import Counter

from pyspark.sql import functions as F

from saltmarsh.plans import order_book, order_layout
from saltmarsh.sources.order_book import read_table


def test_a_filter_on_any_column_skips_half_of_the_files(spark, sf01, tmp_path):
    out = str(tmp_path / "export")
    files = order_layout.multi_filter_export(spark, sf01, out).collect()
    fact, stored = order_book.enrich_lineitems(spark, sf01), spark.read.parquet(out)
    assert stored.columns == fact.columns
    assert fact.exceptAll(stored).count() == stored.exceptAll(fact).count() == 0
    assert sorted(f.file_no for f in files) == list(range(64))
    total = sum(f.row_count for f in files)
    assert total == fact.count() and max(f.row_count for f in files) <= 2 * total / 64
    for what, column in (("date", "o_orderdate"), ("buyer", "o_custkey"), ("product", "l_partkey")):
        counts = {r[0]: r[1] for r in fact.groupBy(column).count().collect() if r[0] is not None}
        ranges = [(f[f"first_{what}"], f[f"last_{what}"]) for f in files]
        for value, n in counts.items():
            if n <= total / 100:
                assert sum(low <= value <= high for low, high in ranges if low is not None) <= 32


def test_each_cell_becomes_one_file(spark, tmp_path):
    rows = spark.range(0, 900, 1, 7).withColumn("cell", (F.col("id") % 3 + F.floor(F.col("id") % 3 / 2)).cast("int"))
    order_layout._write_cells(rows, 4, str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert stored.columns == ["id"]
    files = stored.groupBy(F.col("_metadata.file_name").substr(6, 5).cast("int").alias("file")).agg(F.collect_set(F.col("id") % 3).alias("kinds"), F.count("id").alias("n"))
    assert sorted(map(tuple, files.collect())) == [(0, [0], 300), (1, [1], 300), (3, [2], 300)]


def test_few_rows_have_a_file_each(spark, sf001, tmp_path):
    root = tmp_path / "small"
    for name in ("purchase_orders", "buyers", "market_nations", "market_regions"):
        read_table(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    read_table(spark, sf001, "order_lines").orderBy(*order_layout.LINE_ID).limit(12).write.parquet(f"{root}/order_lines.parquet")
    n = order_book.enrich_lineitems(spark, str(root)).count()
    files = order_layout.multi_filter_export(spark, str(root), str(tmp_path / "out")).collect()
    assert 0 < n <= 12 and sorted((f.file_no, f.row_count) for f in files) == [(i, 1) for i in range(n)]


def test_partitions_are_even_and_products_stay_together(spark, sf001, sf01):
    for root in (sf001, sf01):
        lines, dealt = read_table(spark, root, "order_lines"), order_layout.even_product_partitions(spark, root)
        assert dealt.drop("partition_id").exceptAll(lines).count() == lines.exceptAll(dealt.drop("partition_id")).count() == 0
        assert dealt.where(F.spark_partition_id() != F.col("partition_id")).count() == 0
        held, products, places = Counter(), Counter(), {}
        for r in dealt.groupBy("l_partkey", "partition_id").count().collect():
            held[r.partition_id] += r["count"]
            products[r.l_partkey] += r["count"]
            places.setdefault(r.l_partkey, set()).add(r.partition_id)
        total = sum(held.values())
        mean = total / 20
        assert set(held) == set(range(20)) and max(held.values()) <= max(1.2 * mean, math.ceil(mean))
        for product, n in products.items():
            assert len(places[product]) <= (1 if n < total / 100 else 2 + n // mean)
        assert sum(len(p) > 1 for p in places.values()) <= 2


def test_packing():
    assert order_layout.pack([5, 1, 1, 1, 2], 2) in ([0, 1, 1, 1, 1], [1, 0, 0, 0, 0])
    assert order_layout.pack([], 3) == []
