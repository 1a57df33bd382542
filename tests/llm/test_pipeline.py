import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from saltmarsh.llm.common import map_arrow, saved
from saltmarsh.llm.contamination import plain
from saltmarsh.llm.near_copies import shingle_hashes
from tests.helpers import plan_text


def test_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).schema == docs.schema
    out = corpus_pipeline.run(spark, sf001)
    rows = out.collect()
    before = {r.doc_id: r.text for r in docs.collect()}
    assert 0 < len(rows) < len(before)
    assert all(r.text == before[r.doc_id] and r.n_tokens == len(r.ids) for r in rows)
    items = [plain(r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert not any(i in plain(r.text) for r in rows for i in items)
    assert len({shingle_hashes(r.text).tobytes() for r in rows}) == len(rows)


def test_pipeline_reads_nulls(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    assert out.count() > 0 and out.filter(F.col("text").isNull() | (F.col("n_tokens") != F.size("ids"))).count() == 0


def test_saved_steps_pass_small_batches_to_python(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    schema = spark.createDataFrame([], "n long, size long").schema
    for length in (10, 20_000):
        docs = spark.range(0, 2500, 1, 1).select(F.repeat(F.lit("x"), length).alias("text"))
        found = saved(map_arrow(docs, sizes, schema), "sizes").agg(F.sum("n"), F.max("n"), F.max("size")).first()
        assert found[0] == 2500 and found[1] <= 1000 and found[2] < 5_000_000


def test_token_ids_are_decoded_before_the_stage_ends(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert "MapInArrow" not in plan_text(corpus_pipeline.tokenize(spark, docs, sf001))
