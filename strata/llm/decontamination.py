"""Search for benchmark passages with a positional inverted index of the documents.

The index is partitioned by document: each segment covers about a million words
of whole documents and holds, for every word in them, its sorted positions.  A
phrase is found by intersecting the position lists of its words, each shifted by
the word's place in the phrase, from the rarest word of the segment on.  Only
positions that survive are looked up in the longer lists.

Test phrases go to the segments in blocks of bounded size, so neither the index
nor a large benchmark is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import Scratch
from strata.llm.wordhash import split_text

SEGMENT_WORDS = 1 << 19
#: Bytes of test text that are sent to the executors at a time.
BLOCK_BYTES = 1 << 20
SEGMENT = "doc_ids array<bigint>, starts array<int>, n_words array<int>, terms binary, counts binary, positions binary"
OCCURRENCES = "doc_id bigint, hits array<int>, items array<string>"


class Segment:
    """Position lists of the words of some documents."""

    def __init__(self, starts: np.ndarray, terms: list[bytes], counts: np.ndarray, positions: np.ndarray) -> None:
        self.starts = starts
        self._term = {term: i for i, term in enumerate(terms)}
        self._counts = counts.tolist()
        self._ends = np.cumsum(counts).tolist()
        self._positions = positions

    def _places(self, words: tuple[bytes, ...]) -> list[tuple[int, int, int]]:
        """(occurrences, term, place in the phrase) of the words, rarest first; empty if one is missing."""
        found = [self._term.get(word, -1) for word in words]
        if min(found, default=-1) < 0:
            return []
        return sorted((self._counts[term], term, place) for place, term in enumerate(found))

    def _list(self, term: int) -> np.ndarray:
        end = self._ends[term]
        return self._positions[end - self._counts[term]:end]

    def phrase(self, words: tuple[bytes, ...]) -> np.ndarray:
        """Positions where the words stand next to each other in this order."""
        starts = np.empty(0, np.int32)
        for n, (_, term, place) in enumerate(self._places(words)):
            positions = self._list(term)
            if n == 0:
                starts = positions - np.int32(place)
                continue
            wanted = starts + np.int32(place)
            starts = starts[positions.take(positions.searchsorted(wanted), mode="clip") == wanted]
            if not len(starts):
                break
        return starts.astype(np.int64)

    def near(self, words: tuple[bytes, ...], within: int) -> np.ndarray:
        """First positions of stretches of at most ``within`` words that hold all the words, in any order."""
        lists = [self._list(term) for _, term, _ in self._places(tuple(dict.fromkeys(words)))]
        if not lists:
            return np.empty(0, np.int64)
        found: list[np.ndarray] = []
        for anchor in lists:
            start = anchor.astype(np.int64)
            limit = np.minimum(start + within, self._document_end(start))
            for positions in lists:
                at = np.searchsorted(positions, start)
                inside = at < len(positions)
                inside[inside] = positions[at[inside]] < limit[inside]
                start, limit = start[inside], limit[inside]
            found.append(start)
        return np.unique(np.concatenate(found))

    def _document_end(self, positions: np.ndarray) -> np.ndarray:
        after = np.searchsorted(self.starts, positions, side="right")
        return np.append(self.starts, np.iinfo(np.int64).max)[after]


def _segment_row(doc_ids: list[int], docs: list[list[bytes]]) -> pa.RecordBatch:
    numbers: dict[bytes, int] = {}
    lengths = np.array([len(words) for words in docs], np.int64)
    # One unused position after each document keeps phrases from running into the next one.
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for words in docs for word in words),
                      np.int32, int(lengths.sum()))
    order = np.argsort(ids, kind="stable")
    positions = (np.arange(len(ids)) + np.repeat(np.arange(len(docs)), lengths))[order].astype(np.int32)
    counts = np.bincount(ids, minlength=len(numbers)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array([doc_ids], pa.list_(pa.int64())), pa.array([starts.astype(np.int32)], pa.list_(pa.int32())),
         pa.array([lengths.astype(np.int32)], pa.list_(pa.int32())), pa.array([b" ".join(numbers)], pa.binary()),
         pa.array([counts.tobytes()], pa.binary()), pa.array([positions.tobytes()], pa.binary())],
        ["doc_ids", "starts", "n_words", "terms", "counts", "positions"])


def build_index(docs: DataFrame) -> DataFrame:
    """One row per segment of whole documents; ``docs`` has doc_id and text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        docs: list[list[bytes]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = split_text(text.as_py())
                if docs and size + len(words) > SEGMENT_WORDS:
                    yield _segment_row(ids, docs)
                    ids, docs, size = [], [], 0
                ids.append(doc_id.as_py())
                docs.append(words)
                size += len(words) + 1
        if docs:
            yield _segment_row(ids, docs)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(work, SEGMENT)


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block: list[tuple[str | None, list[bytes]]] = []
    size = 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        if words := split_text(row[1]):
            block.append((row[0], words))
            size += len(row[1])
            if size > BLOCK_BYTES:
                yield block
                block, size = [], 0
    if block:
        yield block


def find_passages(index: DataFrame, items: DataFrame, window: int = 13, within: int | None = None) -> DataFrame:
    """Occurrences of every ``window`` consecutive words of the items, in documents that have any.

    Items with fewer words are searched whole.  With ``within``, the words of a
    window may stand in any order inside a stretch of that many words, and the
    whole stretch counts as the occurrence.  Returns doc_id, hits (word numbers
    inside an occurrence) and items (ids as strings); a document can have one
    row per block of items.
    """

    def searcher(block: list[tuple[str | None, list[bytes]]]):
        windows: dict[tuple[bytes, ...], set[str | None]] = {}
        for item, words in block:
            for at in range(max(1, len(words) - window + 1)):
                windows.setdefault(tuple(words[at:at + window]), set()).add(item)

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    doc_ids, starts, n_words, terms, counts, positions = (
                        batch.column(i)[row].as_py() for i in range(6))
                    segment = Segment(np.array(starts, np.int64), terms.split(b" ") if terms else [],
                                      np.frombuffer(counts, np.int32), np.frombuffer(positions, np.int32))
                    yield _occurrences(segment, doc_ids, n_words, windows, within)
        return work

    scratch = Scratch(index.sparkSession, "passages")
    # One block after the other, so that the driver and the executors hold one at a time.
    found = [scratch.save(index.mapInArrow(searcher(block), OCCURRENCES)) for block in _blocks(items)]
    return reduce(DataFrame.unionByName, found, index.sparkSession.createDataFrame([], OCCURRENCES))


def _occurrences(segment: Segment, doc_ids: list[int], n_words: list[int],
                 windows: dict[tuple[bytes, ...], set[str | None]], within: int | None) -> pa.RecordBatch:
    ends = segment.starts + np.array(n_words)
    hit = np.zeros(int(ends[-1]) + 1, bool)
    items: dict[int, set[str | None]] = {}
    for words, names in windows.items():
        starts = segment.phrase(words) if within is None else segment.near(words, within)
        if not len(starts):
            continue
        owners = np.searchsorted(segment.starts, starts, side="right") - 1
        for step in range(len(words) if within is None else within):
            at = starts + step
            hit[at[at < ends[owners]]] = True
        for owner in np.unique(owners).tolist():
            items.setdefault(owner, set()).update(names)
    docs = sorted(items)
    return pa.RecordBatch.from_arrays(
        [pa.array([doc_ids[d] for d in docs], pa.int64()),
         pa.array([np.flatnonzero(hit[segment.starts[d]:segment.starts[d] + n_words[d]]).astype(np.int32)
                   for d in docs], pa.list_(pa.int32())),
         pa.array([sorted(x for x in items[d] if x is not None) for d in docs], pa.list_(pa.string()))],
        ["doc_id", "hits", "items"])


def contamination(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Words of each document inside benchmark passages, and the items they come from.

    Returns doc_id, n_words, n_hit, items (sorted ids) and contaminated, which
    holds where at least a twentieth of the words are hit.  Words are compared
    without the case of A-Z.  Documents and items without words have no hits;
    items without an id count as hits but are not listed.
    """
    scratch = Scratch(docs.sparkSession, "positional-index")
    index = scratch.save(build_index(docs))
    found = (find_passages(index, items, window).groupBy("doc_id")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("bigint").alias("n_hit"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    sizes = index.select(F.explode(F.arrays_zip("doc_ids", "n_words")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").cast("bigint").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))
