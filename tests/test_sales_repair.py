import pytest
from saltmarsh.plans import sales_repair


def test_what_is_repaired(spark, tmp_path):
    # Made-up rows, some in full-width characters.
    fields = [("12,50", "US"), ("１２．５", "ｕｓ　"), ("－3，5", "DE"), ("1,234", "US"), ("abc", "US"), ("1", "XX"), ("1", None), (None, "US"), ("7", "IN")]
    rows = [(i, i, a, c, "f.csv", i) for i, (a, c) in enumerate(fields)]
    raw = spark.createDataFrame(rows, "order_id long, customer_id long, amount string, country string, source_file string, line_no int")
    got = sales_repair.quarantine_reload(spark, "", str(tmp_path / "out"), raw).orderBy("line_no").collect()
    assert [(r.line_no, str(r.amount), r.country) for r in got] == [(0, "12.50", "US"), (1, "12.50", "US"), (2, "-3.50", "DE")]
    assert got[1].original_amount == "１２．５"
    assert {r.line_no: r.reason for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()} == {
        3: "bad_amount", 4: "bad_amount", 5: "bad_country", 6: "bad_country", 7: "bad_amount"}
