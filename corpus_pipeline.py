"""Cleans a corpus of documents in stages and tokenises what is left.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept.  ``run`` writes every stage's result as Parquet in the
session's shared checkpoint folder and hands it to the next one, so a restart
after lost executors repeats single tasks, not earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, language_id, line_dedup, near_dedup, piece_tokens
from strata.llm.shared import Scratch

#: Documents whose best language scores lower are in no known language.
LEAST_LANGUAGE_SCORE = 0.2


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in a language that the labelled ones are written in.

    Without labelled documents no language is known, and every document stays.
    """
    model = language_id.fit(docs.where(~language_id.held_out(F.col("doc_id"))))
    if not model.languages:
        return docs
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    foreign = Scratch(spark, "foreign").save(language_id.identify(docs, model).where(~known).select("doc_id"))
    return docs.join(foreign, "doc_id", "left_anti").select(docs.columns)


def unshared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them; every document stays."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    kept = line_dedup.drop_shared_lines(docs, carried=row)
    changed = {"text": F.when(F.col("carried.text").isNotNull(), F.col("kept_text")),
               "n_chars": F.when(F.col("n_dropped") > 0, F.char_length("kept_text").cast("bigint"))
               .otherwise(F.col("carried.n_chars"))}
    return kept.select(*[changed.get(name, F.col(f"carried.`{name}`")).alias(name) for name in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    classes = near_dedup.near_duplicates(docs)
    copies = Scratch(spark, "copies").save(classes.where("doc_id <> class_id").select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    copied = Scratch(spark, "contaminated").save(found.where("contaminated").select("doc_id"))
    return docs.join(copied, "doc_id", "left_anti").select(docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of the remaining documents, with the text that their tokens decode to."""
    return piece_tokens.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("known languages", known_languages),
    ("unshared lines", unshared_lines),
    ("one of each group", one_of_each_group),
    ("uncontaminated", uncontaminated),
    ("tokenised", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder))
    return docs
