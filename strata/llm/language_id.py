"""Language identification with string kernels.

Two texts are as similar as the share of byte strings of one to three bytes
that both contain (a blended-spectrum presence kernel).  Nystroem landmarks,
drawn from the labelled rows, turn that kernel into features, and one ridge
regression per language is fitted on them.  The kernel is linear in the
presence vectors, so landmarks and regressions fold into one weight matrix and
a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.wordhash import slices

STRINGS = 1 << 15
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages and a weight for each hashed byte string and language."""

    languages: list[str]
    weights: np.ndarray

    def score(self, presence: np.ndarray) -> np.ndarray:
        """One column per language; 1 means sure, 0 means surely not."""
        size = np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))
        return np.clip(presence @ self.weights / size, 0, 1)


def presence(text: str) -> np.ndarray:
    """Which hashed strings of one to three bytes the lower-cased text contains."""
    found = np.zeros(STRINGS, bool)
    codes = np.frombuffer(text.lower().encode("utf-8"), np.uint8).astype(np.uint32)
    grams = codes
    for size in range(1, 4):
        found[(grams * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(17)] = True
        if len(codes) <= size:
            break
        grams = (grams[:-1] << np.uint32(8)) | codes[size:]
    return found


def fit(labelled: DataFrame, sample_rows: int = 2000, landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Learn the languages of ``labelled`` (doc_id, text, lang).

    The fit uses about ``sample_rows`` rows in all, an equal number per
    language, picked by a hash of doc_id.  Each picked row reaches the driver as
    a vector of 4 KB, whatever the length of its text.  Rows without a label or
    text don't count.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((STRINGS, 0), np.float32))
    share = -(-sample_rows // len(counts))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    wanted = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1 << 30, (share << 30) // n))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.packbits(presence(text.as_py())).tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(vectors, pa.binary())],
                                             ["doc_id", "lang", "strings"])

    sample = (labelled.where(drawn < wanted[F.col("lang")])
              .select(F.col("doc_id").cast("bigint"), "lang", "text")
              .mapInArrow(pack, "doc_id bigint, lang string, strings binary").collect())
    if not sample:
        return LanguageModel([], np.zeros((STRINGS, 0), np.float32))
    sample.sort(key=lambda row: row["doc_id"])
    languages = sorted({row["lang"] for row in sample})

    def vectors(rows: list) -> np.ndarray:
        bits = np.frombuffer(b"".join(row["strings"] for row in rows), np.uint8).reshape(len(rows), -1)
        found = np.unpackbits(bits, axis=1).astype(np.float32)
        return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))

    marks: list = []
    for language in languages:
        marks += [row for row in sample if row["lang"] == language][:max(1, landmarks // len(languages))]
    mark_vectors = vectors(marks)
    kernel = np.vstack([vectors(sample[i:i + 256]) @ mark_vectors.T for i in range(0, len(sample), 256)])
    values, basis = np.linalg.eigh((mark_vectors @ mark_vectors.T).astype(np.float64))
    usable = values > 1e-6 * values.max()
    root = basis[:, usable] / np.sqrt(values[usable])
    features = kernel @ root
    targets = np.array([[row["lang"] == language for language in languages] for row in sample], np.float64)
    weight = 1 / targets.sum(axis=0)[targets.argmax(axis=1)]
    gram = (features * weight[:, None]).T @ features
    solved = np.linalg.solve(gram + ridge * np.eye(len(gram)), (features * weight[:, None]).T @ targets)
    return LanguageModel(languages, (mark_vectors.T @ (root @ solved)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    A text that is NULL or has no letter gets the language ``und`` and score 0,
    and so does every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, 1):
                for at in range(0, part.num_rows, 256):
                    rows = part.slice(at, 256)
                    texts = [text or "" for text in rows.column(1).to_pylist()]
                    known = [bool(model.languages) and any(map(str.isalpha, text)) for text in texts]
                    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                    if any(known):
                        scored = model.score(np.array([presence(t) for t, k in zip(texts, known) if k], np.float32))
                        scores[known] = scored.max(axis=1)
                        for i, best in zip(np.flatnonzero(known), scored.argmax(axis=1)):
                            names[i] = model.languages[best]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                        ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no model is fitted on."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
