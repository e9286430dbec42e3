"""Corpus jobs over a folder of Parquet tables.

Every job takes ``(spark, folder)`` and reads the tables it needs from there:
``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id,
text), ``labels`` (doc_id, quality, toxic), ``conversations`` (conv_id, turn,
role, text) and ``embeddings`` (vec_id, embedding).  Unless they say otherwise,
they return one row per document or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    chat_format, decontamination, importance, language_id, line_dedup, near_dedup, phrases, piece_tokens,
    pseudo_likelihood, quality_rules, repeated_spans, sharding, topk_join,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines of at least 40 characters that five or more documents share, except from the last one."""
    kept = line_dedup.drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's SentencePiece ids and of the text they decode to.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_tokens.round_trip(_table(spark, folder, "documents"), model).drop("decoded")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in 13-word passages of the benchmark, and from which items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document, named by its least doc_id."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered conversations, without those that a longer one continues or repeats."""
    return chat_format.render(_table(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the base and the learned quality rules keep it."""
    return quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 24 shards of equally many rows that keep equal texts together."""
    return sharding.assign(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of the whole corpus."""
    return pseudo_likelihood.score(_table(spark, folder, "documents"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 100 bytes or more that stand earlier in the documents, and digest what is left."""
    return repeated_spans.drop_repeated(_table(spark, folder, "documents")).drop("kept")


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and the rank of the tenth that is drawn by it."""
    found = importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the greatest inner product for every twentieth vector, one row per match."""
    return topk_join.top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 2000 phrases of each language whose words stand together more often than by chance."""
    return phrases.collocations(_table(spark, folder, "documents"))
