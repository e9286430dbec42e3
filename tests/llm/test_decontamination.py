"""Benchmark passages against a plain Python search."""

import re

import numpy as np
import pytest

from strata.llm.decontamination import Segment, build_index, contamination, find_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return WORD.findall(lower)


def expected(texts, items, window=13):
    windows = {}
    for item, text in items:
        found = words(text)
        for at in range(max(1, len(found) - window + 1) if found else 0):
            windows.setdefault(tuple(found[at:at + window]), set()).add(item)
    lengths = {len(w) for w in windows}
    result = {}
    for i, text in texts.items():
        found, hit, names = words(text), set(), set()
        for length in lengths:
            for at in range(len(found) - length + 1):
                if items_here := windows.get(tuple(found[at:at + length])):
                    hit.update(range(at, at + length))
                    names |= items_here
        result[i] = (len(found), len(hit), sorted(str(n) for n in names), bool(hit) and 20 * len(hit) >= len(found))
    return result


def test_given_tables(documents, spark, data_root):
    texts, frame = documents
    items = spark.read.parquet(f"{data_root}/odd/benchmark.parquet")
    found = {row[0]: tuple(row)[1:] for row in contamination(frame, items).collect()}
    assert found == expected(texts, [(r["item_id"], r["text"]) for r in items.collect()])
    assert any(flag for *_, flag in found.values())


def test_made_up_items(made_up, spark):
    texts, frame = made_up
    source = words(texts[max(texts)])
    items = [(1, " ".join(source[50:80])), (1, "repeated id alpha"), (2, "Alpha BETA"), (3, None), (4, " .. "),
             (12, " ".join(source[70:83]).upper()), (None, "x1")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {row[0]: tuple(row)[1:] for row in contamination(frame, table).collect()}
    want = expected(texts, items)
    assert found == {i: (n, hit, [x for x in names if x != "None"], flag) for i, (n, hit, names, flag) in want.items()}


@pytest.mark.parametrize("empty_side", ["documents", "items"])
def test_no_rows(made_up, no_documents, spark, empty_side):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    if empty_side == "documents":
        assert contamination(no_documents, some).count() == 0
    else:
        assert not contamination(made_up[1], none).where("n_hit > 0").count()


def test_proximity_matches_ignore_order_and_document_borders(spark):
    docs = spark.createDataFrame([(1, "the red quick fox jumps"), (2, "fox"), (3, "quick red dog red fox quick")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, "quick red fox")], "item_id long, text string")
    found = {r["doc_id"]: r["hits"] for r in find_passages(build_index(docs.coalesce(1)), items, within=3).collect()}
    assert found == {1: [1, 2, 3], 3: [3, 4, 5]}


def test_segment_without_documents_words():
    segment = Segment(np.array([0]), [], np.empty(0, np.int32), np.empty(0, np.int32))
    assert len(segment.phrase((b"a",))) == 0
