import hashlib
import random
import time

import pyarrow as pa
import sentencepiece

from saltmarsh.llm.queries import piece_report
from saltmarsh.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces, id_lists, read_model

# Made-up texts: spaces at the ends and in runs, characters without a piece, names of special pieces.
TEXTS = [None, "", " ", " a  b\t\n", "▁▁a▁b", "<s> </s> <0x0A>", "naïve ﬁ ① 漢字 🙂\x00", "ab" * 30_000, " " * 5000 + "x", "one text", "one text"]


def test_ids_equal_those_of_the_library(spark):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(i, t, "kept", f"{i}") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "n long, text string, ids string, `a.b` string")
    found = decode_pieces(encode_pieces(docs, model), model)
    assert found.columns == ["n", "a.b", "ids", "decoded"]
    expected = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in enumerate(TEXTS)]
    assert [(r.n, r.ids, r.decoded) for r in found.orderBy("n").collect()] == expected


def test_random_joins_of_pieces():
    encoder, draw = PieceEncoder(read_model()), random.Random(3)
    pieces = [*encoder.ids, "①", "\n"]
    for _ in range(5000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 7)))
        assert encoder.encode(text) == encoder.library.encode(text)
    for _ in range(3000):
        text = "".join(draw.choices("etaoin \t", k=draw.randint(1, 60)))
        assert encoder.encode(text) == encoder.library.encode(text)


def test_report_of_a_folder(spark, odd):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for row in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids = library.encode(row.text or "")
        expected.append((row.doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    assert sorted(map(tuple, piece_report(spark, odd).collect()), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    model = read_model()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(docs, model), model).count() == 0


def test_ids_are_not_read_one_by_one():
    rows = [list(range(300_000)), None, []] * 3
    column = pa.array(rows, pa.list_(pa.int32()))

    def seconds(read):
        start = time.process_time()
        assert read() == [r or [] for r in rows]
        return time.process_time() - start

    assert 3 * seconds(lambda: list(id_lists(column))) < seconds(lambda: [x.as_py() or [] for x in column])
