"""Near-duplicate documents by probability Jaccard similarity.

A document is the weighted set of its runs of five words.  Each shingle sends
arrivals of a Poisson process whose rate is its weight; every arrival falls into
one of the signature's registers, and the earliest one stays.  Arrivals that
come after all registers are full are never generated, so the work for a
document hardly depends on its length.  Two registers agree with the
probability Jaccard similarity of the documents.

Every document is searched with weight 1 for each shingle, where that is the
plain Jaccard similarity of the sets, and one that repeats shingles also with
their counts as weights.  Documents whose registers agree in a whole band are
candidates.  They are compared exactly, on their sets of shingles, before they
are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected
from strata.llm.shared import Scratch
from strata.llm.wordhash import BASE, hash_words, mix, slices

#: 28 bands of 6 registers find a pair of similarity 0.8 with probability 0.9998.
BANDS, ROWS = 28, 6
FEATURES = "doc_id bigint, content binary, bands array<bigint>, shingles binary, marks array<bigint>"
#: Numbers of 64 bits in which a document marks its shingles.
MARKS = 8


def shingle_sets(texts: list[str | None], words: int = 5) -> tuple[np.ndarray, ...]:
    """Distinct shingles of each text: owner number, 48-bit hash, count and 64-bit hash, sorted by owner and hash.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    hashes, starts = hash_words(texts)
    lengths = np.diff(starts)
    runs = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), runs)
    first = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + starts[owner]
    value = np.zeros(len(first), np.uint64)
    for step in range(words):
        inside = first + step < starts[owner + 1]
        value[inside] = (value[inside] + hashes[first[inside] + step]) * BASE
    value = mix(value)
    keys = (owner.astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16))
    order = np.argsort(keys)
    keys, value = keys[order], value[order]
    new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0) if len(keys) else np.empty(0, np.int64)
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts, value[new]


def signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """For each document and register, the shingle of the earliest arrival (0 without shingles)."""
    total = np.bincount(owner, weights=weight, minlength=n_docs)
    time = np.full(n_docs * size, np.inf)
    first = np.zeros(n_docs * size, np.uint64)
    # Registers fill after about size * ln(size) arrivals; a document that needs more gets another try.
    limit = size * (np.log(size) + 3) / np.maximum(total, 1)
    open_docs = total > 0
    while open_docs.any():
        alive = np.flatnonzero(open_docs[owner])
        at, state = np.zeros(len(alive)), mix(shingle[alive] + BASE)
        while len(alive):
            uniform = ((state >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)
            at = at - np.log(uniform) / weight[alive]
            early = at <= limit[owner[alive]]
            alive, at, state = alive[early], at[early], mix(state[early] + BASE)
            cell = owner[alive] * size + (state % np.uint64(size)).astype(np.int64)
            np.minimum.at(time, cell, at)
            best = time[cell] == at
            first[cell[best]] = shingle[alive[best]]
            state = mix(state + BASE)
        open_docs &= np.isinf(time.reshape(n_docs, size)).any(axis=1)
        limit = limit * 2
    return first.reshape(n_docs, size)


def _bands(registers: np.ndarray) -> np.ndarray:
    """One hash for each document and band of registers."""
    registers = registers.reshape(-1, BANDS, ROWS)
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(registers), 1))
    for row in range(ROWS):
        bands = mix(bands * BASE + registers[:, :, row] + np.uint64(1))
    return bands.view(np.int64)


def shingle_marks(owner: np.ndarray, shingle: np.ndarray, n_docs: int) -> np.ndarray:
    """For each document, bits that flip with every shingle of 32 bits; shingles are sorted by owner and value.

    Each shingle that only one of two documents has changes at most one bit
    between them, so they differ in at least as many shingles as bits.
    """
    marks = np.zeros(n_docs * MARKS, np.uint64)
    if len(owner):
        place = owner * MARKS + (shingle >> np.uint64(29)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        marks[place[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (shingle & np.uint64(63)), first)
    return marks.view(np.int64).reshape(n_docs, MARKS)


def _features(part: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    owner, shingle, count, full = shingle_sets(part.column(1).to_pylist())
    n = part.num_rows
    edges = np.searchsorted(owner, np.arange(n + 1))
    # One shingle more or less takes a smaller set below the threshold, so only equal sets can match it.
    small = np.diff(edges) < threshold / (1 - threshold) - 1e-9 if threshold < 1 else np.ones(n, bool)
    bands = list(_bands(signatures(owner, shingle, np.ones(len(owner)), n, BANDS * ROWS)))
    for doc in np.flatnonzero(small).tolist():
        bands[doc] = np.empty(0, np.int64)
    # Without repeated shingles both weightings give the same bands.
    repeats = np.unique(owner[(count > 1) & ~small[owner]])
    some = np.isin(owner, repeats)
    weighted = _bands(signatures(np.searchsorted(repeats, owner[some]), shingle[some], count[some].astype(np.float64),
                                 len(repeats), BANDS * ROWS))
    for doc, more in zip(repeats.tolist(), weighted):
        bands[doc] = np.concatenate([bands[doc], more])
    short = shingle >> np.uint64(16)
    sets = [short[a:b].astype(np.uint32).tobytes() for a, b in zip(edges, edges[1:])]
    return pa.RecordBatch.from_arrays(
        [part.column(0), pa.array([hashlib.md5(full[a:b].tobytes()).digest() if b > a else None
                                   for a, b in zip(edges, edges[1:])], pa.binary()),
         pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.binary()),
         pa.array(list(shingle_marks(owner, short, n)), pa.list_(pa.int64()))],
        ["doc_id", "content", "bands", "shingles", "marks"])


def _similar(pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose sets of shingles are similar enough, without the sets."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
                common = 0
                if min(len(a), len(b)) >= threshold * max(len(a), len(b)):
                    both = np.sort(np.concatenate([a, b]))
                    common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= threshold * (len(a) + len(b) - common))
            yield batch.select(["a", "b", "low", "high"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "a_set", "b_set", "low", "high").mapInArrow(
        work, "a bigint, b bigint, low bigint, high bigint")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id and class_id of every document; a class is named by its least doc_id.

    Documents are linked if the sets of their five-word runs have a Jaccard
    similarity of at least ``threshold``; classes are the connected groups.
    Words are compared without punctuation and the case of A-Z.  A document
    without words (NULL and empty texts too) is a class of its own.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                yield _features(part, threshold)

    features = scratch.save(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
                            .mapInArrow(work, FEATURES))
    # Documents with equal shingles are one text from here on.
    copies = scratch.save(features.where("content IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")))
    links = _links(features, copies, scratch, threshold)
    classes = connected(links, scratch).withColumnRenamed("node", "first")
    named = (copies.select("content", "first").join(classes, "first", "left")
             .select("content", F.coalesce("component", "first").alias("class_id")))
    return (features.select("doc_id", "content").join(named, "content", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def own_shingles(sets: DataFrame) -> DataFrame:
    """(doc, own): how many shingles of each document of ``sets`` (doc, shingles) no other one of them has.

    Documents without such shingles have no row.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x.as_buffer(), np.int32) for x in batch.column(1)]
            docs = np.repeat(batch.column(0).to_numpy(), [len(x) for x in held])
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(np.concatenate(held))], ["doc", "shingle"])

    return (sets.select("doc", "shingles").mapInArrow(work, "doc bigint, shingle int")
            .groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc").alias("doc")).where("n = 1")
            .groupBy("doc").agg(F.count("*").alias("own")))


def _links(features: DataFrame, copies: DataFrame, scratch: Scratch, threshold: float) -> DataFrame:
    """Enough similar pairs (a, b) to connect every group of similar texts.

    Each round picks members of every bucket as its centres and compares them
    with the members that no known link connects to them yet.  A centre has then
    met its whole bucket and leaves it.  All links found so far are followed to
    their end before the next round, so a group of near copies drops out of its
    buckets as soon as any chain connects it.  A bucket is finished when its
    remaining members are all connected; no link between groups is lost.

    Buckets that the first round leaves open can hold many texts that resemble
    each other, but not enough.  From then on, the shingles that only one of the
    remaining texts has are counted: two texts have at most their other shingles
    in common.  Pairs that this keeps below the threshold are not compared, and
    texts with few shingles of their own become centres first, since they are
    closest to what the group shares.  Of the others, only pairs whose marks
    differ in few enough bits are compared.
    """
    buckets = copies.select(F.col("first").alias("doc"), F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = scratch.save(buckets.join(shared, "bucket", "left_semi").withColumn("class", F.col("doc")))
    sets = scratch.save(features.select(F.col("doc_id").alias("doc"), "shingles", "marks").join(
        members.select("doc").distinct(), "doc", "left_semi"))
    links = []
    centres_each = 1
    while True:
        members = scratch.save(_open(members))
        if members.isEmpty():
            break
        if centres_each == 1:
            members = members.withColumns({"size": F.lit(0), "common": F.lit(0), "marks": F.lit(None).cast("array<bigint>")})
        else:
            left = sets.join(members.select("doc").distinct(), "doc", "left_semi")
            size = (F.octet_length("shingles") / 4).cast("int")
            counts = left.join(own_shingles(left), "doc", "left").select(
                "doc", size.alias("size"), (size - F.coalesce("own", F.lit(0))).cast("int").alias("common"), "marks")
            # Not even a text that consists of the common shingles alone would be similar enough to the others.
            members = scratch.save(_open(members.join(counts.where(F.col("common") >= threshold * F.col("size")), "doc")))
        # Members that nothing connects yet come before others with as many shingles of their own.
        order = F.struct(F.col("size") - F.col("common"), F.col("class") != F.col("doc"),
                         F.xxhash64("doc", F.lit(centres_each)), "doc", "class", "size", "common", "marks")
        slot = F.pmod(F.xxhash64("doc", F.lit(-centres_each)), F.lit(centres_each))
        centres = scratch.save(members.groupBy("bucket", slot.alias("slot")).agg(F.min(order).alias("c")).select(
            "bucket", F.col("c.doc").alias("centre"), F.col("c.class").alias("side"),
            F.col("c.size").alias("centre_size"), F.col("c.common").alias("centre_common"),
            F.col("c.marks").alias("centre_marks")))
        most = F.least("common", "centre_common")
        differ = reduce(Column.__add__, [F.bit_count(F.col("marks")[i].bitwiseXOR(F.col("centre_marks")[i]))
                                         for i in range(MARKS)])
        # The first round has no marks yet.
        near = F.coalesce(differ * (1 + threshold) <= (F.col("size") + F.col("centre_size")) * (1 - threshold) + 1e-6,
                          F.lit(True))
        pairs = (members.join(centres, "bucket").where("class <> side")
                 .where(most >= threshold * (F.col("size") + F.col("centre_size") - most)).where(near)
                 .select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b"),
                         F.least("class", "side").alias("low"), F.greatest("class", "side").alias("high")).distinct())
        found = scratch.save(_similar(
            pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("a_set")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("b_set")), "b"), threshold))
        links.append(found.select("a", "b"))
        merged = connected(found.select(F.col("low").alias("a"), F.col("high").alias("b")), scratch).select(
            F.col("node").alias("class"), F.col("component").alias("to"))
        members = (members.join(centres.select("bucket", F.col("centre").alias("doc")), ["bucket", "doc"], "left_anti")
                   .join(merged, "class", "left").select("doc", "bucket", F.coalesce("to", "class").alias("class")))
        centres_each *= 8
    return reduce(DataFrame.union, links, members.select(F.col("doc").alias("a"), F.col("doc").alias("b")))


def _open(members: DataFrame) -> DataFrame:
    """Members of the buckets that still hold more than one class."""
    several = members.groupBy("bucket").agg(
        F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("bucket")
    return members.join(several, "bucket", "left_semi")
