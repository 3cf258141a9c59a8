"""One callable per text job: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the tables ``documents`` (doc_id, text, lang, source,
n_chars), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding) as ``<table>.parquet``. Every job covers the whole table and the
whole of each text. Vocabulary files are read from ``tokenizer_dir``, by default the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm import (conversations, decontaminate, filter_audit, main_text, near_duplicates, nearest_vectors, personal_data,
                           quality_rules, secrets, source_mixing, token_counts, token_files, toxicity)
from tierhouse.llm.spans import listed, of_kinds
from tierhouse.llm.tables import read_table

PIECE_MODEL, BYTE_MODEL = "piece_bpe_32k.model", "byte_bpe_50k.json"
END_ID = 2


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base quality counts of each document, and whether it also reads like one of the corpus's languages."""
    return quality_rules.judge_quality(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken of each document when sources are mixed by the weights 1, 2, 3."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    return source_mixing.mix_sources(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def _span_report(found: DataFrame, plain_kinds: tuple[str, ...]) -> DataFrame:
    return found.select("doc_id", *(F.size(of_kinds("spans", (k,))).cast("long").alias(f"n_{k}") for k in plain_kinds),
                        F.sha2(listed(of_kinds("spans", plain_kinds)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document: counts per plain kind, a digest of those spans, and all spans."""
    return _span_report(secrets.find_secrets(read_table(spark, source_dir, "documents")), secrets.PLAIN_KINDS)


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts per plain kind, a digest of those spans, and all spans."""
    return _span_report(personal_data.find_personal_data(read_table(spark, source_dir, "documents")), personal_data.PLAIN_KINDS)


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), _vocabulary(PIECE_MODEL, tokenizer_dir))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items, and which items occur."""
    index = decontaminate.index_documents(read_table(spark, source_dir, "documents"))
    found = decontaminate.benchmark_overlap(index, read_table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def token_file_contents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents written to binary files, and what the files hold when read back."""
    return token_files.tokenize_to_files(read_table(spark, source_dir, "documents"), _vocabulary(BYTE_MODEL, tokenizer_dir), END_ID)


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each web page, without menus, adverts, comments and other boilerplate."""
    return main_text.extract_main_text(read_table(spark, source_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by links of 85% or more shared five-word shingles; the smallest id of each group is kept."""
    return near_duplicates.near_duplicates(read_table(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from three quarters of the labels; the rest are held out for tests."""
    labels = read_table(spark, source_dir, "labels")
    scored = toxicity.score_toxicity(read_table(spark, source_dir, "documents"), labels.where(~toxicity.held_out("doc_id")))
    return scored.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", "predicted")


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, by inner product."""
    return nearest_vectors.nearest_vectors(read_table(spark, source_dir, "embeddings"), "vec_id % 20 = 0")


def filter_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five quality filters removes from each source, at every step of every order they can run in."""
    judged = filter_audit.failed_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return filter_audit.fold_orders(judged)


def conversation_repairs(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation, with a digest of the repaired transcript."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return conversations.repair_conversations(turns, ids).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.sha2(lines, 256).alias("repaired_sha256"))
