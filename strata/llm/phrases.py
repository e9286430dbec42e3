"""Phrases whose words stand together more often than chance would have it.

Prefix polynomials give the Rabin-Karp fingerprint of any run of words from two
array look-ups.  Spark sums the fingerprints of one and two words first; longer
runs are only counted if every pair of words inside is frequent.  Frequent
fingerprints go into a bit table of fixed size, which tells the last reading
which runs to write out as text.  Counts are taken on that text, with the first
place of each phrase, so runs that share a fingerprint are never added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shared import Scratch
from strata.llm.wordhash import BASE, mix, slices
from strata.sources.lookups import broadcast_if_small

#: Lower-cases A-Z, turns tabs into spaces and every mark that ends a piece into a line feed.
CLEAN = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Longer texts are read in parts of about this many bytes.
PART_BYTES = 1 << 20
UNKNOWN = "und"


@dataclass(frozen=True)
class PhraseRules:
    """Which phrases count, and how many to report for each language."""

    longest: int = 5
    least_count: int = 100
    covered_percent: int = 100
    reported: int = 2000
    #: Bits of the table of frequent fingerprints.  A fuller table lets more rare runs through, nothing else.
    filter_bits: int = 27


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(size, BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Runs:
    """All runs of words in some cleaned texts, with their fingerprints."""

    def __init__(self, texts: list[bytes], seeds: np.ndarray, own: list[int]) -> None:
        raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        gap = (raw == 32) | (raw == 10)
        # Runs of blanks shrink to one, so that a run of words is one slice of the buffer.
        keep = ~gap
        keep[1:] |= ~gap[:-1]
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        first, after = edges[::2], edges[1::2]
        place = np.cumsum(keep)
        self.start, self.end = place[first] - 1, place[after - 1]
        self.buffer = raw[keep]
        self.piece = np.cumsum(raw == 10)[first]
        offsets = np.cumsum([0, *[len(t) + 1 for t in texts]])
        self.text = np.searchsorted(offsets, first, side="right") - 1
        self.mine = first < (offsets[:-1] + own)[self.text]
        self._seed = seeds[self.text]
        up, down = _powers(1 << int(len(self.buffer)).bit_length())
        self._up = up
        self._prefix = np.zeros(len(self.buffer) + 1, np.uint64)
        np.cumsum((self.buffer + np.uint64(1)) * down[:len(self.buffer)], out=self._prefix[1:])

    def starts(self, words: int) -> np.ndarray:
        """Where runs of so many words begin that lie within one piece."""
        last = len(self.start) - words + 1
        if last <= 0:
            return np.empty(0, np.int64)
        return np.flatnonzero((self.piece[:last] == self.piece[words - 1:]) & self.mine[:last])

    def fingerprints(self, at: np.ndarray, words: int) -> np.ndarray:
        start = self.start[at]
        return mix((self._prefix[self.end[at + words - 1]] - self._prefix[start]) * self._up[start] + self._seed[at])

    def word_ids(self) -> np.ndarray:
        """Equal numbers for equal words, and for no others."""
        every = np.arange(len(self.start))
        if not len(every):
            return every
        _, first, ids = np.unique(self.fingerprints(every, 1), return_index=True, return_inverse=True)
        like = first[ids]
        length = self.end - self.start
        differs = length != length[like]
        alive, step = np.flatnonzero(~differs & (like != every)), 0
        while len(alive):
            unequal = self.buffer[self.start[alive] + step] != self.buffer[self.start[like[alive]] + step]
            differs[alive[unequal]] = True
            step += 1
            alive = alive[~unequal & (length[alive] > step)]
        return np.where(differs, len(first) + every, ids)

    def phrases(self, at: np.ndarray, words: int) -> pa.Array:
        start, size = self.start[at], self.end[at + words - 1] - self.start[at]
        offsets = np.concatenate([[0], np.cumsum(size)])
        flat = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)),
                                           pa.py_buffer(self.buffer[flat]))


def _parts(text: bytes, longest: int) -> Iterator[tuple[bytes, int]]:
    """A cleaned text in parts, each with the words that runs reach into, and the bytes where runs may begin."""
    at = 0
    while len(text) - at > PART_BYTES:
        cut = max(text.rfind(b" ", at, at + PART_BYTES), text.rfind(b"\n", at, at + PART_BYTES))
        if cut <= at:
            break
        end = cut
        for _ in range(longest - 1):
            while text[end:end + 1] in (b" ", b"\n"):
                end += 1
            ahead = [found for mark in (b" ", b"\n") if (found := text.find(mark, end)) >= 0]
            end = min(ahead, default=len(text))
        yield text[at:end], cut - at
        at = cut
    yield text[at:], len(text) - at


def _seed(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode("utf-8"), digest_size=8).digest(), "little")


def _read(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[Runs, list[int], list[str]]]:
    """Runs of words of the texts, with the doc_id and language of each text."""
    for batch in batches:
        for rows in slices(batch, 1, PART_BYTES):
            group: list[tuple[bytes, int, int, str]] = []
            for doc, text, language in zip(*(c.to_pylist() for c in rows.columns)):
                for part, own in _parts((text or "").encode("utf-8").translate(CLEAN), longest):
                    group.append((part, own, doc, language))
                    if len(part) >= PART_BYTES // 2:
                        yield _runs(group)
                        group = []
            if group:
                yield _runs(group)


def _runs(group: list[tuple[bytes, int, int, str]]) -> tuple[Runs, list[int], list[str]]:
    # In order of doc_id, so that the first of equal runs has the least.
    texts, own, docs, languages = map(list, zip(*sorted(group, key=lambda part: part[2])))
    seeds = {language: _seed(language) for language in set(languages)}
    return Runs(texts, np.array([seeds[x] for x in languages], np.uint64), own), docs, languages


def _bits(fingerprints: np.ndarray, filter_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each fingerprint in the bit table."""
    high = fingerprints >> np.uint64(64 - filter_bits)
    low = fingerprints & np.uint64((1 << filter_bits) - 1)
    return high, low


def _listed(table: np.ndarray, fingerprints: np.ndarray, filter_bits: int) -> np.ndarray:
    found = np.ones(len(fingerprints), bool)
    for place in _bits(fingerprints, filter_bits):
        found &= (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def _frequent(docs: DataFrame, lengths: range, rules: PhraseRules, pairs: np.ndarray | None) -> np.ndarray:
    """Bit table of the fingerprints that occur often enough, for runs of the given lengths.

    With the table of frequent ``pairs``, runs that hold a rarer pair are skipped.
    """
    filter_bits, longest = rules.filter_bits, rules.longest
    shared = None if pairs is None else docs.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, _, _ in _read(batches, longest):
            likely = np.ones(len(runs.start), bool)
            if shared is not None:
                # Runs that begin in the overlap of a long text count there too, as inner pairs.
                runs.mine, mine = np.ones(len(runs.start), bool), runs.mine
                at = runs.starts(2)
                likely = np.zeros(len(runs.start), bool)
                likely[at] = _listed(shared.value, runs.fingerprints(at, 2), filter_bits)
                runs.mine = mine
            for words in lengths:
                at = runs.starts(words)
                if shared is not None:
                    at = at[np.logical_and.reduce([likely[at + i] for i in range(words - 1)])]
                found, n = np.unique(runs.fingerprints(at, words), return_counts=True)
                for i in range(0, len(found), 1 << 16):
                    yield pa.RecordBatch.from_pydict({"print": found[i:i + (1 << 16)].view(np.int64),
                                                      "n": n[i:i + (1 << 16)]})

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.concatenate(_bits(batch.column(0).to_numpy().view(np.uint64), filter_bits))
            yield pa.RecordBatch.from_pydict({"cell": (place >> np.uint64(6)).astype(np.int64),
                                              "bits": (np.uint64(1) << (place & np.uint64(63))).view(np.int64)})

    often = (docs.mapInArrow(count, "print bigint, n bigint").groupBy("print").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= rules.least_count).select("print"))
    cells = often.mapInArrow(places, "cell bigint, bits bigint").groupBy("cell").agg(F.bit_or("bits").alias("bits"))
    table = np.zeros(1 << (filter_bits - 6), np.int64)
    found = cells.toArrow()
    table[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint8)


def _phrases(docs: DataFrame, rules: PhraseRules, table: np.ndarray) -> DataFrame:
    """lang, phrase, n and first place of every run of words that is listed in ``table``.

    The row without a phrase holds the number of all words of its language.
    """
    filter_bits, longest = rules.filter_bits, rules.longest
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "n", "doc_id", "word"]
        for runs, docs, languages in _read(batches, longest):
            ids = runs.word_ids()
            doc_ids, lang = np.array(docs, np.int64), pa.array(languages, pa.string())
            total = np.bincount(runs.text[runs.mine], minlength=len(docs))
            yield pa.RecordBatch.from_arrays(
                [lang, pa.nulls(len(docs), pa.string()), pa.array(total, pa.int64()), pa.array(doc_ids),
                 pa.array(np.zeros(len(docs), np.int64))], names)
            for words in range(1, longest + 1):
                at = runs.starts(words)
                fingerprints = runs.fingerprints(at, words)
                listed = _listed(shared.value, fingerprints, filter_bits)
                at = at[listed]
                _, first, group, n = np.unique(fingerprints[listed], return_index=True, return_inverse=True,
                                               return_counts=True)
                like = at[first][group]
                # A run that only shares the fingerprint of the first one goes out by itself.
                alone = np.logical_or.reduce([ids[at + i] != ids[like + i] for i in range(words)])
                n -= np.bincount(group[alone], minlength=len(n))
                at, n = np.concatenate([at[first], at[alone]]), np.concatenate([n, np.ones(alone.sum(), np.int64)])
                for i in range(0, len(at), 1 << 16):
                    rows = at[i:i + (1 << 16)]
                    yield pa.RecordBatch.from_arrays(
                        [lang.take(pa.array(runs.text[rows])), runs.phrases(rows, words), pa.array(n[i:i + (1 << 16)]),
                         pa.array(doc_ids[runs.text[rows]]), pa.array(runs.start[rows])], names)

    found = docs.mapInArrow(write, "lang string, phrase string, n bigint, doc_id bigint, word bigint")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.min("doc_id").alias("first_doc"))


def collocations(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """The phrases of each language that hold together best.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    A-Z are lower-cased, punctuation and line ends cut a text into pieces, and
    blanks cut pieces into words.  A phrase of 2 to ``longest`` words that occurs
    ``least_count`` times or more is scored at its weakest cut: a thousand times
    its count over the count expected if both parts met by chance.  It is left
    out if it lies inside a longer phrase that is (by ``covered_percent``) as
    frequent.  Returns lang, rank, phrase, a (its count), l and r (those of the
    two parts), n (all words of the language), score and first_doc, the least
    doc_id that holds the phrase.

    A NULL language counts as ``und``; NULL and blank texts hold no words.
    Repeated rows count again.  Very long texts are read whole, in parts that
    overlap.  Equal scores go by count, then by the phrase's bytes.  Without
    frequent phrases the result is empty.  The driver only holds the bit table.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)))
    table = _frequent(texts, range(1, 3), rules, None)
    if rules.longest > 2:
        table = table | _frequent(texts, range(3, rules.longest + 1), rules, table)
    counted = scratch.save(_phrases(texts, rules, table).where(
        F.col("phrase").isNull() | (F.col("n") >= rules.least_count)))
    return _ranked(counted, scratch, rules)


def _ranked(counted: DataFrame, scratch: Scratch, rules: PhraseRules) -> DataFrame:
    totals = counted.where("phrase IS NULL").select("lang", F.col("n").cast("decimal(19,0)").alias("words"))
    parts = counted.where("phrase IS NOT NULL").select("lang", "phrase", "n")
    chosen = (counted.where("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), "first_doc")
              .withColumn("size", F.size(F.split("phrase", " "))))
    cut = chosen.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).withColumn(
        "head", F.expr("substring_index(phrase, ' ', k)")).withColumn("tail", F.expr("substring_index(phrase, ' ', k - size)"))
    scored = scratch.save(
        cut.join(parts.toDF("lang", "head", "l"), ["lang", "head"]).join(parts.toDF("lang", "tail", "r"), ["lang", "tail"])
        .join(broadcast_if_small(totals), "lang")
        .withColumn("score", F.expr("(CAST(1000 * a AS DECIMAL(19,0)) * words)"
                                    " DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))"))
        .groupBy("lang", "phrase", "a", "first_doc", "size", F.col("words").cast("bigint").alias("n"))
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest")))
    inside = (scored.where("size > 2").select(
        "lang", F.col("a").alias("longer"), F.explode(F.expr(
            "flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1),"
            " i -> array_join(slice(split(phrase, ' '), i, w), ' '))))")).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < rules.covered_percent * F.col("a")))
            .withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= rules.reported)
            .select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score", "first_doc"))
