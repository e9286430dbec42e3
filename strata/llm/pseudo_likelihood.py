"""Scores of documents by a language model that sees both sides of every word.

A document's score is the sum of the log-probabilities of its words, each given
the two words before and the two after it (pseudo-likelihood).  Two parts predict
a word:

* A small network gives the probability of the word's class from the classes of
  its neighbours; corpus counts give that of the word within its class.
  Frequent words are classes of their own.  Words are told apart by hash buckets,
  whose number grows with the root of the corpus, as vocabularies do.
* A table of the whole corpus holds what else stood between the same four words.
  It grows with the corpus, stays spread over the executors and never counts the
  word that is being predicted.  The network is its prior, so it decides alone
  where the four neighbours occur nowhere else.

Training predicts every word once.  Each partition trains on its own words from
a common start, and Spark averages the networks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import Scratch
from strata.llm.wordhash import BASE, hash_words, mix, slices

#: Bits of the bucket numbers, at least and at most; the counts of all buckets fit into 8 MB.
FEWEST_BITS, MOST_BITS = 12, 20
CLASSES, OWN = 128, 64
HIDDEN = 32
OFFSETS = (-2, -1, 1, 2)
#: Class of the places before the first and after the last word.
EDGE = CLASSES
BATCH = 1024
#: Words whose surroundings one task counts, roughly.
PART_WORDS = 2 << 20
#: How many sightings of the same four neighbours the network's opinion is worth.
PRIOR = 1.0


@dataclass
class Network:
    """Class scores from one embedding per offset and neighbour class."""

    embed: np.ndarray
    out: np.ndarray

    @staticmethod
    def new() -> "Network":
        draw = np.random.default_rng(0)
        return Network(draw.normal(0, 0.1, (len(OFFSETS), CLASSES + 1, HIDDEN)).astype(np.float32),
                       draw.normal(0, 0.1, (HIDDEN + 1, CLASSES)).astype(np.float32))

    @staticmethod
    def from_vector(values: np.ndarray) -> "Network":
        cut = len(OFFSETS) * (CLASSES + 1) * HIDDEN
        values = values.astype(np.float32)
        return Network(values[:cut].reshape(len(OFFSETS), CLASSES + 1, HIDDEN), values[cut:].reshape(HIDDEN + 1, CLASSES))

    def vector(self) -> np.ndarray:
        return np.concatenate([self.embed.ravel(), self.out.ravel()])

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """Activations of every word, and a last column of ones for the bias."""
        state = self.embed[0].take(around[0], axis=0)
        for side in range(1, len(OFFSETS)):
            state += self.embed[side].take(around[side], axis=0)
        # tanh(x) = 1 - 2 / (exp(2x) + 1), which numpy finds faster; beyond 20 it is 1.
        state += state
        np.exp(np.minimum(state, 40, out=state), out=state)
        state += 1
        np.divide(-2, state, out=state)
        state += 1
        return np.hstack([state, np.ones((len(state), 1), np.float32)])

    def scores(self, state: np.ndarray) -> np.ndarray:
        """Scores of all classes, one row for each class, none so great that its exponential overflows."""
        found = self.out.T @ state.T
        # Activations are at most 1, so no score exceeds the sum of its weights.
        if np.abs(self.out).sum(axis=0).max() > 40:
            found -= found.max(axis=0)
        return found

    def log_probability(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        scores = self.scores(self.hidden(around))
        chosen = scores[target, np.arange(len(target))]
        return chosen - np.log(np.exp(scores, out=scores).sum(axis=0))

    def train(self, around: np.ndarray, target: np.ndarray, squares: "Network", rate: float = 0.1) -> None:
        """One step of Adagrad on a batch of masked words."""
        state = self.hidden(around)
        error = self.scores(state)
        np.exp(error, out=error)
        error /= error.sum(axis=0) * np.float32(len(target))
        error[target, np.arange(len(target))] -= np.float32(1 / len(target))
        back = error.T @ self.out[:-1].T
        back *= 1 - state[:, :-1] ** 2
        gradient = (error @ state).T
        squares.out += gradient * gradient
        self.out -= rate * gradient / np.sqrt(squares.out)
        gradient = _sums(around, back)
        squares.embed += gradient * gradient
        self.embed -= rate * gradient / np.sqrt(squares.embed)


def _sums(around: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each offset and neighbour class, the sum of the rows of the words that have it there."""
    cell = (around + np.arange(len(OFFSETS))[:, None] * (CLASSES + 1)).astype(np.uint16).ravel()
    order = np.argsort(cell, kind="stable")
    cell = cell[order]
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    found = np.zeros((len(OFFSETS) * (CLASSES + 1), rows.shape[1]), np.float32)
    # Complex numbers add two columns at once, in half the time.
    pairs = rows.take(order % len(rows), axis=0).view(np.complex64)
    found[cell[first]] = np.add.reduceat(pairs, first, axis=0).view(np.float32)
    return found.reshape(len(OFFSETS), CLASSES + 1, -1)


@dataclass
class Vocabulary:
    """Class of each bucket, and the log-probability of the bucket within its class."""

    classes: np.ndarray
    within: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray) -> "Vocabulary":
        order = np.argsort(-counts, kind="stable")
        classes = np.empty(len(counts), np.int64)
        classes[order[:OWN]] = np.arange(OWN)
        classes[order[OWN:]] = OWN + np.arange(len(counts) - OWN) % (CLASSES - OWN)
        smoothed = counts + 1.0
        return Vocabulary(classes, np.log(smoothed / np.bincount(classes, weights=smoothed, minlength=CLASSES)[classes]))

    def buckets(self, words: np.ndarray) -> np.ndarray:
        return _buckets(words, len(self.classes))


def _buckets(words: np.ndarray, size: int) -> np.ndarray:
    return words >> np.uint32(33 - size.bit_length())


def _neighbours(values: np.ndarray, starts: np.ndarray, edge: int) -> np.ndarray:
    """Values at each offset of every word; ``starts`` bounds the documents."""
    # Documents are laid out with so many edges between them that no offset reaches the next one.
    gap = max(OFFSETS)
    place = np.arange(len(values)) + np.repeat(np.arange(1, len(starts)) * gap, np.diff(starts))
    spaced = np.full(len(values) + len(starts) * gap, edge, values.dtype)
    spaced[place] = values
    return np.stack([spaced[place + offset] for offset in OFFSETS])


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of each chunk and the bounds of its documents."""
    for words, sizes in zip(batch.column("words"), batch.column("sizes")):
        yield np.frombuffer(words.as_buffer(), np.uint32), np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])


def hashed_words(docs: DataFrame) -> DataFrame:
    """Chunks of documents: chunk, doc_ids, sizes (words of each) and words (hashes of four bytes, lower-cased)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 1):
                hashes, starts = hash_words(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), pa.ListArray.from_arrays([0, part.num_rows], pa.concat_arrays([part.column(0)])),
                     pa.array([np.diff(starts)], pa.list_(pa.int64())),
                     pa.array([(hashes >> np.uint64(32)).astype(np.uint32).tobytes()], pa.binary())],
                    ["chunk", "doc_ids", "sizes", "words"])
                chunk += 1

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        work, "chunk bigint, doc_ids array<bigint>, sizes array<bigint>, words binary")


def corpus_counts(words: DataFrame, total: int) -> np.ndarray:
    """Occurrences of every bucket in all documents, which have ``total`` words."""
    size = 1 << min(MOST_BITS, max(FEWEST_BITS, total.bit_length() // 2 + 2))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            for some, _ in _chunks(batch):
                found += np.bincount(_buckets(some, size), minlength=size)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(found[used], pa.int64())], ["bucket", "n"])

    counts = np.zeros(size, np.int64)
    summed = words.mapInArrow(work, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[summed.column("bucket").to_numpy()] = summed.column("n").to_numpy()
    return counts


def train(words: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> Network:
    """Average of the networks that the partitions train, started anew from it in each round.

    Each round masks another share of the words, so all together predict every word once.
    """
    network = Network.new()
    for turn in range(rounds):
        start = network.vector()

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Network.from_vector(start.copy())
            squares = Network.from_vector(np.full(len(start), 1e-4))
            draw = np.random.default_rng([turn, TaskContext.get().partitionId()])
            seen = 0
            for batch in batches:
                for some, starts in _chunks(batch):
                    target = vocabulary.classes[vocabulary.buckets(some)]
                    around = _neighbours(target, starts, EDGE)
                    masked = draw.permutation(np.arange(turn, len(target), rounds))
                    for at in range(0, len(masked), BATCH):
                        chosen = masked[at:at + BATCH]
                        own.train(around[:, chosen], target[chosen], squares)
                    seen += len(masked)
            if seen:
                values = own.vector().astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(values))), pa.array(values), pa.array(np.full(len(values), seen))],
                    ["place", "value", "weight"])

        averaged = (words.mapInArrow(work, "place bigint, value double, weight bigint").groupBy("place")
                    .agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("value")).toArrow())
        if not averaged.num_rows:
            return network
        values = np.empty(averaged.num_rows)
        values[averaged.column("place").to_numpy()] = averaged.column("value").to_numpy()
        network = Network.from_vector(values)
    return network


def _surroundings(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A key for each word: 48 bits of its four neighbours' hash, then 16 of its own."""
    key = np.zeros(len(words), np.uint64)
    for side in _neighbours(words.astype(np.uint64) + np.uint64(1), starts, 0):
        key = mix(key * BASE + side)
    return (key & np.uint64(0xFFFFFFFFFFFF0000)) | (words >> np.uint32(16))


def _runs(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Total weight of each sorted value's run of equal ones."""
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return np.repeat(np.add.reduceat(weights, first), np.diff(np.append(first, len(values))))


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, the first bytes of all before the second ones, which compresses better."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def _count(table: pa.Table) -> pa.Table:
    """How often each chunk's keys, and their neighbours with any word, occur in all chunks."""
    keys = [_unpacked(x) for x in table.column("keys")]
    edges = np.cumsum([len(x) for x in keys])[:-1]
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    n = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("n")])[order].astype(np.int64)
    found = np.empty((len(keys), 2), np.float32)
    found[order, 0] = _runs(keys, n)
    found[order, 1] = _runs(keys >> np.uint64(16), n)
    return pa.table({"chunk": table.column("chunk"), "part": table.column("part"),
                     "seen": pa.array([x.tobytes() for x in np.split(found, edges)], pa.binary())})


def sightings(words: DataFrame, parts: int) -> DataFrame:
    """(chunk, part, seen): corpus counts for the distinct keys of each chunk, in the order of part and key.

    A chunk sends each of its keys once with a count, so a passage that stands in
    very many documents arrives once per chunk.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, (some, starts) in zip(batch.column("chunk").to_pylist(), _chunks(batch)):
                keys, n = np.unique(_surroundings(some, starts), return_counts=True)
                part = ((keys >> np.uint64(40)) * np.uint64(parts)) >> np.uint64(24)
                used, first = np.unique(part, return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), chunk)), pa.array(used.astype(np.int32)),
                     pa.array([_packed(x) for x in np.split(keys, first[1:])][:len(used)], pa.binary()),
                     pa.array([x.tobytes() for x in np.split(n.astype(np.uint32), first[1:])][:len(used)], pa.binary())],
                    ["chunk", "part", "keys", "n"])

    return words.mapInArrow(work, "chunk bigint, part int, keys binary, n binary").groupBy("part").applyInArrow(
        _count, "chunk bigint, part int, seen binary")


def score(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, log_likelihood (sum over the words) and per_word of every whole text.

    The model is trained on the same documents.  A text without words, NULL
    included, has log_likelihood 0 and no per_word value.  Repeated doc_ids give
    one row each, and an empty table gives none.  Of very long texts, all words
    are in one task's memory at once, at some 100 bytes a word.
    """
    words = Scratch(docs.sparkSession, "hashed-words").save(hashed_words(docs))
    total = words.agg(F.sum(F.octet_length("words") / 4).cast("bigint")).first()[0] or 0
    vocabulary = Vocabulary.from_counts(corpus_counts(words, total))
    return likelihoods(words, vocabulary, train(words, vocabulary), total // PART_WORDS + 1)


def likelihoods(words: DataFrame, vocabulary: Vocabulary, network: Network, parts: int) -> DataFrame:
    """Scores of the documents in ``words`` by a trained network and the table of what stood where."""
    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        # The chunk itself has no part, and NULLs come last.
        chunk = table.slice(table.num_rows - 1).combine_chunks().to_batches()[0]
        some, starts = next(_chunks(chunk))
        found = np.zeros(len(some))
        if len(some):
            seen = np.concatenate([np.frombuffer(x.as_buffer(), np.float32) for x in table.column("seen")[:-1]])
            own = np.unique(_surroundings(some, starts), return_inverse=True)[1]
            buckets = vocabulary.buckets(some)
            target = vocabulary.classes[buckets]
            around = _neighbours(target, starts, EDGE)
            for at in range(0, len(some), BATCH):
                part = slice(at, at + BATCH)
                guess = np.exp(vocabulary.within[buckets[part]] + network.log_probability(around[:, part], target[part]))
                same, any_word = seen.reshape(-1, 2)[own[part]].astype(np.float64).T - 1
                found[part] = np.log((same + PRIOR * guess) / (any_word + PRIOR))
        return pa.table({"doc_id": chunk.column("doc_ids")[0].values, "n_words": np.diff(starts),
                         "log_likelihood": np.diff(np.concatenate([[0.0], np.cumsum(found)])[starts])})

    rows = words.unionByName(sightings(words, parts), allowMissingColumns=True)
    return rows.groupBy("chunk").applyInArrow(work, "doc_id bigint, n_words bigint, log_likelihood double").withColumn(
        "per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
