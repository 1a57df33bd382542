import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from saltmarsh.llm.exact_copies import exact_copies, without_exact_copies
from saltmarsh.llm.queries import EXACT_COPIES_SQL, exact_copy_report
from tests.helpers import assert_matches_sql

SCHEMA = "doc_id long, text string, digest string, keep_id int"
# Made-up rows: copies that differ in white space, NULLs, a repeated row, a no-break space.
ROWS = [
    (5, "a  b\n", "x", 1),
    (3, "a b ", "y", 2),
    (9, "a b ", None, None),
    (4, None, "z", 3),
    (2, "", "z", 3),
    (7, "q", "r", 4),
    (7, "q", "r", 4),
    (None, "a\tb ", "n", 5),
    (None, "lone", "n", 5),
    (11, "w " * 40_000, "long", 6),
    (12, "w\r\n" * 40_000, "long", 6),
]


def expected(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).digest()) for i in ids]
    return sorted(out, key=str)


def found(df):
    return sorted(
        ((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in df.collect()), key=str
    )


def test_brute_force(spark):
    assert found(exact_copies(spark.createDataFrame(ROWS, SCHEMA))) == expected(ROWS)


def test_equal_digests_of_different_texts_do_not_merge(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    weak = exact_copies(docs, digest=lambda text: F.substring(F.unhex(F.sha2(text, 256)), 1, 0))
    assert [r[:4] for r in found(weak)] == sorted([r[:4] for r in expected(ROWS)], key=str)


def test_one_row_of_each_text_stays(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    left = without_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted([3, 9, 2, 7, None, 11], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_copies(docs).count() == 0
    assert without_exact_copies(docs).count() == 0


def test_hot_text_is_counted_once(spark):
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text")
    )
    hot = exact_copies(docs.repartition(7)).filter("group_size > 1")
    assert hot.agg(F.count("*"), F.min("keep_id"), F.max("keep_id"), F.sum(F.col("kept").cast("int"))).first()[:] == (1667, 0, 0, 1)


def test_report_matches_sql(spark, sf01, odd):
    for root in (sf01, odd):
        assert_matches_sql(exact_copy_report(spark, root), root, EXACT_COPIES_SQL)
