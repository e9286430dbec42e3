"""Removal of long strings that occur earlier in the corpus, with a sampled suffix array.

Texts are compared as bytes.  Every window of ``WINDOW`` bytes chooses one of
the suffixes that start in it, by the least hash of the suffix's first ``LEAD``
bytes; equal windows choose the same one, so equal strings meet although only
one suffix in about 35 is kept.  The kept suffixes are range-partitioned by
their first bytes with splitters taken from a sample, and each range is sorted
key by key.  A range ends between different first bytes, so equal suffixes are
never divided between two ranges.

A kept suffix stands for all windows that chose it.  If the text under these
windows is the same as earlier, all of it is repeated.  Where only the first
bytes agree, at the ends of repeated passages, a second step compares every
single window, dealt by its hash.  Of suffixes with equal first bytes, and of
equal windows, each slice of the documents sends only the earliest one, so a
passage that stands in very many documents arrives once per slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import Scratch
from strata.llm.wordhash import BASE, mix, slices

WINDOW, LEAD = 100, 32
#: Bytes of text whose suffixes one range holds, roughly.
RANGE_BYTES = 16 << 20
#: Parts that single windows are dealt to by their hash, for each range.
PARTS_EACH = 4
SAMPLE_DOCS = 2000
SUFFIX = np.dtype([("lead", "<u8"), ("around", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("width", "u1")])
HELD = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("start", "<i4")])
SPAN = np.dtype([("start", "<i4"), ("end", "<i4")])


def _hashes(buffer: np.ndarray, sizes: tuple[int, ...]) -> dict[int, np.ndarray]:
    """Hash of the ``size`` bytes from each position on, for powers of two, by doubling."""
    found, size, value = {}, 1, buffer.astype(np.uint64) + np.uint64(1)
    factor = np.array([BASE])
    while True:
        if size in sizes:
            found[size] = value
        if size == max(sizes) or len(value) <= size:
            break
        value = value[:-size] * factor + value[size:]
        factor = factor * factor
        size *= 2
    return found


def _window_hashes(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first LEAD and of all WINDOW (64 + 32 + 4) bytes from each position on."""
    found = _hashes(buffer, (4, LEAD, 64))
    n = len(buffer) - WINDOW + 1
    whole = (found[64][:n] * BASE ** np.uint64(32) + found[32][64:64 + n]) * BASE ** np.uint64(4) + found[4][96:96 + n]
    return found[LEAD], whole


def _first_bytes(buffer: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first eight bytes of the suffixes, as numbers that sort like the bytes."""
    value = np.zeros(len(at), np.uint64)
    for step in range(8):
        value = (value << np.uint64(8)) | buffer[at + step]
    return value


def chosen_suffixes(buffer: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each suffix that windows chose: its place, first and last window, lead and surroundings.

    ``bounds`` are the starts of the documents in the buffer and its end.
    """
    empty = np.empty(0, np.int64)
    if len(buffer) < WINDOW:
        return (empty,) * 3 + (empty.astype(np.uint64),) * 2
    lead, whole = _window_hashes(buffer)
    least = (mix(lead) & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(lead), dtype=np.uint64)
    span = 1
    while span * 2 <= WINDOW - LEAD + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = WINDOW - LEAD + 1 - span
    least = np.minimum(least[:len(least) - rest], least[rest:])[:len(whole)]
    inside = np.ones(len(buffer), bool)
    for back in range(1, WINDOW):
        inside[np.maximum(bounds[1:] - back, bounds[:-1])[np.diff(bounds) > 0]] = False
    windows = np.flatnonzero(inside[:len(whole)])
    if not len(windows):
        return (empty,) * 3 + (empty.astype(np.uint64),) * 2
    place = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    place, first, last = place[new], windows[new], windows[np.append(new[1:], len(windows)) - 1]
    around = mix((whole[first] * BASE + whole[last]) * BASE + ((place - first) * 128 + last - first).astype(np.uint64))
    return place, first, last, mix(lead[place]), around


def sort_by_keys(*keys: np.ndarray) -> np.ndarray:
    """Order by the first key, then only the tied stretches by the next one, and so on."""
    order = np.argsort(keys[0], kind="stable")
    tied = keys[0][order]
    group = np.cumsum(np.diff(tied, prepend=tied[:1]) != 0)
    for key in keys[1:]:
        same = np.diff(group) == 0
        open_ = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False)) if len(group) else group
        if not len(open_):
            break
        part = order[open_]
        order[open_] = part[np.lexsort((key[part], group[open_]))]
        new = np.diff(group, prepend=group[:1]) != 0
        new[1:] |= key[order][1:] != key[order][:-1]
        group = np.cumsum(new)
    return order


def _found(docs: np.ndarray, spans: np.ndarray, ask_docs: np.ndarray, asks: np.ndarray) -> pa.RecordBatch:
    """One row for each repeated span and each open question, with the two ends packed into one number."""
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([docs, ask_docs])), pa.array(np.concatenate([spans, asks]).view("<i8")),
         pa.array(np.arange(len(docs) + len(asks)) >= len(docs))], ["doc_id", "span", "ask"])


def _joined(docs: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in the order of documents and places, with those that touch made one."""
    if not len(docs):
        return docs, spans
    new = np.flatnonzero(np.insert((docs[1:] != docs[:-1]) | (spans["start"][1:] > spans["end"][:-1]), 0, True))
    return docs[new], _spans(spans["start"][new], spans["end"][np.append(new[1:], len(docs)) - 1])


def _dealt(owner: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """One row per owner with all its rows, the first bytes of all before the second ones, which compresses better."""
    order = np.argsort(owner, kind="stable")
    used, edges = np.unique(owner[order], return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()),
         pa.array([rows[order[a:b]].view(np.uint8).reshape(b - a, -1).T.tobytes()
                   for a, b in zip(edges, np.append(edges[1:], len(rows)))], pa.binary())],
        ["owner", "rows"])


def _gathered(table: pa.Table, kind: np.dtype) -> np.ndarray:
    """All rows that were dealt to one owner."""
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(kind.itemsize, -1) for x in table.column("rows")]
    return np.ascontiguousarray(np.concatenate(parts, axis=1).T).view(kind).ravel()


def _both(dealt: pa.RecordBatch, found: pa.RecordBatch) -> pa.RecordBatch:
    """Rows for other tasks and rows by document in one table, with NULL in the other's columns."""
    names = dealt.schema.names + found.schema.names
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([column, pa.nulls(found.num_rows, column.type)]) for column in dealt.columns]
        + [pa.concat_arrays([pa.nulls(dealt.num_rows, column.type), column]) for column in found.columns], names)


def _spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    found = np.empty(len(start), SPAN)
    found["start"], found["end"] = start, end
    return found


def _windows(suffixes: np.ndarray) -> np.ndarray:
    """Where the windows that chose the suffixes start."""
    return _spans(suffixes["start"], suffixes["start"] + suffixes["width"] + 1)


def _covered(suffixes: np.ndarray) -> np.ndarray:
    """All bytes of the windows that chose the suffixes."""
    return _spans(suffixes["start"], suffixes["start"] + suffixes["width"] + WINDOW)


def _buffer(part: pa.RecordBatch) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Document ids in order, their bytes one after another, and the bounds."""
    docs = sorted(zip(part.column(0).to_pylist(), part.column(1).to_pylist()), key=lambda doc: doc[0])
    encoded = [(text or "").encode("utf-8") for _, text in docs]
    bounds = np.concatenate([[0], np.cumsum([len(e) for e in encoded])]).astype(np.int64)
    return [i for i, _ in docs], np.frombuffer(b"".join(encoded), np.uint8), bounds


def _splitters(docs: DataFrame) -> np.ndarray:
    """First bytes that divide the suffixes into ranges of about equal size, from a sample of documents."""
    total = docs.count()
    share = min(1 << 30, (SAMPLE_DOCS << 30) // max(total, 1))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                _, buffer, bounds = _buffer(part)
                place = chosen_suffixes(buffer, bounds)[0]
                some = place[::max(1, len(place) // (16 * part.num_rows))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(buffer)]), pa.array([_first_bytes(buffer, some).tobytes()], pa.binary())],
                    ["size", "first"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share).mapInArrow(
        work, "size bigint, first binary").collect()
    ranges = sum(row["size"] for row in sample) * (1 << 30) // max(share, 1) // RANGE_BYTES + 1
    first = np.sort(np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(r["first"], np.uint64) for r in sample]]))
    return np.unique(first[(np.arange(1, ranges) * len(first)) // ranges]) if len(first) else first


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, span) with the parts of documents that stand earlier too; spans of a document can overlap."""
    scratch = Scratch(docs.sparkSession, "suffixes")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    splitters = _splitters(docs)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                ids, buffer, bounds = _buffer(part)
                place, first, last, lead, around = chosen_suffixes(buffer, bounds)
                owner = np.searchsorted(bounds, first, side="right") - 1
                suffixes = np.empty(len(place), SUFFIX)
                suffixes["lead"], suffixes["around"] = lead, around
                suffixes["doc"], suffixes["start"] = np.array(ids, np.int64)[owner], first - bounds[owner]
                suffixes["width"] = last - first
                # Places are in the order of documents, so the first of equal suffixes is the earliest.
                kept = np.sort(np.unique(around, return_index=True)[1])
                again = np.ones(len(place), bool)
                again[kept] = False
                # Suffixes with one lead but several surroundings are all compared window by window.
                _, first_of, group, count = np.unique(
                    lead[kept], return_index=True, return_inverse=True, return_counts=True)
                sent, asked = kept[np.sort(first_of)], suffixes[kept[count[group] > 1]]
                local = suffixes[again]
                yield _both(_dealt(np.searchsorted(splitters, _first_bytes(buffer, place[sent]), side="right"), suffixes[sent]),
                            _found(*_joined(local["doc"], _covered(local)), *_joined(asked["doc"], _windows(asked))))

    gathered = scratch.save(docs.mapInArrow(gather, "owner int, rows binary, doc_id bigint, span bigint, ask boolean"))

    def compare(table: pa.Table) -> pa.Table:
        rows = _gathered(table, SUFFIX)
        rows = rows[sort_by_keys(rows["lead"], rows["around"], rows["doc"], rows["start"])]
        new_lead = np.diff(rows["lead"], prepend=~rows["lead"][:1]) != 0
        new = new_lead | (np.diff(rows["around"], prepend=rows["around"][:1]) != 0)
        group = np.cumsum(new_lead) - 1
        several = np.bincount(group, weights=new)[group] > 1
        again, asked = rows[~new], rows[new & several]
        return pa.Table.from_batches([_found(again["doc"], _covered(again), asked["doc"], _windows(asked))])

    compared = scratch.save(gathered.where("owner IS NOT NULL").select("owner", "rows").groupBy("owner").applyInArrow(
        compare, "doc_id bigint, span bigint, ask boolean"))
    within = _results(scratch, gathered)
    asks = within.union(compared).where("ask").groupBy("doc_id").agg(F.collect_list("span").alias("asks"))
    held = scratch.save(single_windows(docs.join(asks, "doc_id"), PARTS_EACH * (len(splitters) + 1)))
    at_ends = scratch.save(held.where("owner IS NOT NULL").select("owner", "rows").groupBy("owner").applyInArrow(
        _held_earlier, "doc_id bigint, span bigint, ask boolean"))
    found = [table.where("NOT ask").select("doc_id", "span")
             for table in (within, compared, _results(scratch, held), at_ends)]
    return reduce(DataFrame.union, found)


def _results(scratch: Scratch, mixed: DataFrame) -> DataFrame:
    """Keep the rows by document of a table whose rows for other tasks were read, and free its disk space."""
    kept = scratch.save(mixed.where("owner IS NULL").select("doc_id", "span", "ask"))
    scratch.drop(mixed)
    return kept


def single_windows(docs: DataFrame, parts: int) -> DataFrame:
    """The windows that ``docs`` (doc_id, text, asks) ask for, dealt to parts by their hash.

    Rows have either ``owner`` (the part) and ``rows`` (the earliest of equal
    windows in a slice of the documents), or ``doc_id`` and a ``span`` of the
    other ones.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                part = part.take(pc.sort_indices(part.column(0)))
                ids, buffer, bounds = _buffer(part)
                asks = [x.values.to_numpy().view(SPAN) for x in part.column(2)]
                shift = np.repeat(bounds[:-1], [len(x) for x in asks])
                asks = np.concatenate(asks)
                size = len(buffer) + 1
                open_ = np.bincount(shift + asks["start"], minlength=size) - np.bincount(shift + asks["end"], minlength=size)
                at = np.flatnonzero(np.cumsum(open_))
                value = mix(_window_hashes(buffer)[1][at])
                owner = np.searchsorted(bounds, at, side="right") - 1
                held = np.empty(len(at), HELD)
                held["hash"], held["doc"], held["start"] = value, np.array(ids, np.int64)[owner], at - bounds[owner]
                first = np.sort(np.unique(value, return_index=True)[1])
                again = np.ones(len(at), bool)
                again[first] = False
                yield _both(_dealt((value[first] % np.uint64(parts)).astype(np.int32), held[first]), _repeats(held[again]))

    return docs.select("doc_id", "text", "asks").mapInArrow(work, "owner int, rows binary, doc_id bigint, span bigint, ask boolean")


def _held_earlier(table: pa.Table) -> pa.Table:
    """Spans of all windows but the earliest of equal ones."""
    held = _gathered(table, HELD)
    held = held[sort_by_keys(held["hash"], held["doc"], held["start"])]
    again = held[1:][held["hash"][1:] == held["hash"][:-1]]
    return pa.Table.from_batches([_repeats(again[np.lexsort((again["start"], again["doc"]))])])


def _repeats(held: np.ndarray) -> pa.RecordBatch:
    """Spans that the windows cover, by document; windows are in order, and neighbours share a span."""
    new = np.flatnonzero((np.diff(held["start"], prepend=-2) != 1) | (np.diff(held["doc"], prepend=held["doc"][:1]) != 0))
    last = np.append(new[1:], len(held))[:len(new)] - 1
    none = np.empty(0, np.int64)
    return _found(held["doc"][new], _spans(held["start"][new], held["start"][last] + WINDOW), none, np.empty(0, SPAN))


def drop_repeated(docs: DataFrame) -> DataFrame:
    """Remove every byte that a string of ``WINDOW`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one.
    Returns doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes,
    which may cut characters).  NULL texts count as empty.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows = [_kept(text, spans.values) for text, spans in zip(part.column(1).to_pylist(), part.column(2))]
                size, removed, spans, kept, sha = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size), pa.array(removed), pa.array(spans), pa.array(kept, pa.binary()),
                     pa.array(sha)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(spans, "doc_id", "left").mapInArrow(
        work, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")


def _kept(text: str | None, spans: pa.Array | None) -> tuple[int, int, int, bytes, str]:
    data = (text or "").encode("utf-8")
    if spans is None:
        return len(data), 0, 0, data, hashlib.sha256(data).hexdigest()
    found = spans.to_numpy().view(SPAN)
    found = found[np.argsort(found["start"])]
    reach = np.maximum.accumulate(found["end"])
    new = np.flatnonzero(np.insert(found["start"][1:] > reach[:-1], 0, True))
    starts, ends = found["start"][new].tolist(), reach[np.append(new[1:], len(found)) - 1].tolist()
    kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
    return len(data), len(data) - len(kept), len(starts), kept, hashlib.sha256(kept).hexdigest()
