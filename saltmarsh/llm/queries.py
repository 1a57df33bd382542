"""The corpus operators applied to a folder of tables, with results in fixed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.llm.byte_pairs import decode, encode, read_ranks
from saltmarsh.llm.chats import format_chats
from saltmarsh.llm.common import fold
from saltmarsh.llm.contamination import contaminated
from saltmarsh.llm.exact_copies import exact_copies
from saltmarsh.llm.languages import label_languages, learn_languages
from saltmarsh.llm.licenses import find_licenses
from saltmarsh.llm.near_copies import near_copies
from saltmarsh.llm.ngram_model import score_texts
from saltmarsh.llm.secrets import find_secrets
from saltmarsh.llm.sentence_pieces import decode_pieces, encode_pieces, read_model
from saltmarsh.llm.toxicity import THRESHOLD, learn_toxicity, toxicity_scores
from saltmarsh.plans.order_book import job_output


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


# Exact copies, stated with plain grouping over the normalised text.
EXACT_COPIES_SQL = r"""
WITH rows AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM rows WINDOW same AS (PARTITION BY content)
"""


def exact_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each text: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    found = exact_copies(_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of documents: ``doc_id, n_shingles, component_id, kept``."""
    return near_copies(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in documents: ``doc_id, item_id, distance, end``."""
    return contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    A quarter of the ids is held out: their labels are never learned from.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = learn_toxicity(docs, _table(spark, root, "labels").filter(~held_out))
    scored = toxicity_scores(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def token_report(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded bytes: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    ranks = read_ranks(ranks_file)
    coded = decode(encode(_table(spark, root, "documents").select("doc_id", "text"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_report(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece token counts and digests: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    model = read_model(model_file)
    coded = decode_pieces(encode_pieces(_table(spark, root, "documents").select("doc_id", "text"), model), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists all findings as ``kind:start:end``; ``base_sha256`` digests those of the first
    three kinds alone. A ledger in the output folder, one for each ``root``, lets later runs scan
    only new texts.
    """
    found = find_secrets(_table(spark, root, "documents"), path="doc_id", ledger=job_output(spark, "secret_matches", root))
    of = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = ("assign", "access", "hex")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        F.col("path").alias("doc_id"), *counts, F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training text of every maximal conversation: ``conv_id, part, n_turns, n_copies, text``."""
    return format_chats(_table(spark, root, "conversations"))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Main language of every document: ``doc_id, held_out, lang_pred, score``.

    A fifth of the ids is held out: their ``lang`` is never learned from.
    """
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = learn_languages(docs.filter(~held_out))
    found = label_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("share").alias("score"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in documents: ``doc_id, license_id, whole_text, places``."""
    return find_licenses(_table(spark, root, "documents"))


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under an n-gram model of the others.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. A seventh of
    the ids is held out: nothing is counted in their texts.
    """
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    found = score_texts(_table(spark, root, "documents"), learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
