"""Importance resampling: draw the documents that look most like a target corpus.

Texts are cut into words by an untrained ``tokenizers`` pre-tokeniser, which
returns the offsets of each word.  Windows over those offset pairs are the runs
of words that count as features; each run's CRC-32 names its bucket.  A bucket's
gain says how much more frequent it is in the target than in the documents, a
document's weight sums the gains of its runs, and Gumbel noise on the weights
turns "take the highest scores" into a weighted draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from strata.llm.shared import Scratch

#: Digits, small letters and everything beyond ASCII make up words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Longer texts are handed to the pre-tokeniser in pieces of about this many bytes.
PIECE_BYTES = 1 << 20


@dataclass(frozen=True)
class Resampling:
    """What counts as a feature, and how many documents to draw."""

    longest_run: int = 1
    buckets: int = 10_000
    percent: int = 10
    least_words: int = 20
    seed: int = 2024


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


CRC = _crc_table()


def _continue_crc(state: np.ndarray, buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 registers after reading ``buffer[start:end]``, one window for each register."""
    state, at, alive = state.copy(), start.copy(), np.flatnonzero(start < end)
    while len(alive):
        state[alive] = CRC[(state[alive] ^ buffer[at[alive]]) & 255] ^ (state[alive] >> 8)
        at[alive] += 1
        alive = alive[at[alive] < end[alive]]
    return state


def _pieces(text: bytes) -> Iterator[bytes]:
    """Cut a lower-cased text between words, so that no piece is much longer than ``PIECE_BYTES``."""
    at = 0
    while len(text) - at > PIECE_BYTES:
        cut = max(text.rfind(mark, at, at + PIECE_BYTES) for mark in (b" ", b"\n"))
        if cut <= at:
            cut = min((found for mark in (b" ", b"\n") if (found := text.find(mark, at + 1)) > 0), default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def run_buckets(text: str | None, splitter: Split, longest_run: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of 1 to ``longest_run`` words in it."""
    lowered = (text or "").encode("utf-8").lower()
    spans, base = [], 0
    for piece in _pieces(lowered):
        words = PreTokenizedString(piece.decode("utf-8"))
        splitter.pre_tokenize(words)
        spans.append(np.array([span for _, span, _ in words.get_splits("original", "byte")],
                              np.int64).reshape(-1, 2) + base)
        base += len(piece)
    start, end = np.concatenate(spans).T
    buffer = np.frombuffer(lowered, np.uint8)
    found = []
    state = np.full(len(start), 0xFFFFFFFF, np.uint32)
    for length in range(longest_run):
        # A run grows by a space and its next word.
        state = state[:len(start) - length]
        if length:
            state = CRC[(state ^ 32) & 255] ^ (state >> 8)
        state = _continue_crc(state, buffer, start[length:], end[length:])
        found.append((~state) % buckets)
    return len(start), np.concatenate(found)


def _features(texts: DataFrame, plan: Resampling) -> DataFrame:
    """(id, n_words, n_features, runs) with the bucket of every run, four bytes each."""
    longest_run, buckets = plan.longest_run, plan.buckets

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Split(Regex(WORD), behavior="removed", invert=True)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                found = [run_buckets(text.as_py(), splitter, longest_run, buckets) for text in rows.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([n for n, _ in found], pa.int64()),
                     pa.array([len(runs) for _, runs in found], pa.int64()),
                     pa.array([runs.astype("<u4").tobytes() for _, runs in found], pa.binary())],
                    ["id", "n_words", "n_features", "runs"])

    return texts.toDF("id", "text").mapInArrow(work, "id bigint, n_words bigint, n_features bigint, runs binary")


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket; every task counts its own first."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                total += np.bincount(np.frombuffer(runs.as_buffer(), "<u4"), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = features.select("runs").mapInArrow(work, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    histogram = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        histogram[bucket] = n
    return histogram


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequencies in target and documents."""
    size = len(documents)
    s_all, t_all = int(documents.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, plan: Resampling = Resampling()) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw a share of them.

    ``docs`` needs ``doc_id`` (unique) and ``text``, ``target`` only ``text``;
    other columns are ignored.  Returns doc_id, n_words, n_features, weight,
    score and rank, which is NULL for documents that were not drawn.  Words are
    runs of digits, ASCII letters in any case and other characters.  NULL and
    blank texts have no words and weight 0; documents of fewer than
    ``least_words`` words are never drawn.  Equal scores go to the smaller
    doc_id.  Texts of any length are read whole, in pieces.  Without documents
    the result is empty; without a target, rarer words weigh more.

    The driver holds one count for each of the ``buckets``, whatever the input.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "resampling")
    features = scratch.save(_features(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), plan))
    wanted = _features(target.select(F.lit(0).cast("bigint"), F.col("text").cast("string")), plan)
    gains = spark.sparkContext.broadcast(
        bucket_gains(_histogram(features, plan.buckets), _histogram(wanted, plan.buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains.value[np.frombuffer(runs.as_buffer(), "<u4")].sum()) for runs in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())],
                                             ["doc_id", "n_words", "n_features", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{plan.seed}:"), F.col("doc_id").cast("string")), 256), 1, 8),
                  16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = scratch.save(features.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
                          .withColumn("score", F.col("weight") + noise))
    ranked = _ranks(scored.where(F.col("n_words") >= plan.least_words).select("doc_id", "score"), scratch, plan.percent)
    return scored.join(ranked, "doc_id", "left")


def _ranks(scored: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """(doc_id, rank) of the highest scores.

    Spark sorts the rows over many partitions and numbers them in each; the
    number of rows in the partitions before gives the rest of the rank.
    """
    number = F.monotonically_increasing_id()
    ordered = scratch.save(scored.orderBy(F.desc("score"), "doc_id").select("doc_id", number.alias("number")))
    part, place = F.shiftright("number", 33), F.col("number").bitwiseAND((1 << 33) - 1)
    sizes = sorted(ordered.groupBy(part.alias("part")).count().collect())
    before, rows = {}, 0
    for part_id, size in sizes:
        before[part_id] = rows
        rows += size
    if not rows:
        return ordered.select("doc_id", F.col("number").alias("rank"))
    offsets = F.create_map(*[F.lit(x).cast("bigint") for pair in before.items() for x in pair])
    return (ordered.select("doc_id", (offsets[part] + place + 1).alias("rank"))
            .where(F.col("rank") <= rows * percent // 100))
