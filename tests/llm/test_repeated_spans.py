"""Removal of repeated strings against a set of all earlier strings."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.repeated_spans import SPAN, WINDOW, drop_repeated, repeated_spans, single_windows
from strata.session import checkpoint_root


def expected(texts):
    seen, result = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode("utf-8")
        covered = bytearray(len(data))
        for at in range(len(data) - WINDOW + 1):
            string = data[at:at + WINDOW]
            if string in seen:
                covered[at:at + WINDOW] = b"\x01" * WINDOW
            else:
                seen.add(string)
        spans = sum(1 for at, flag in enumerate(covered) if flag and (at == 0 or not covered[at - 1]))
        result[i] = (len(data), sum(covered), spans, bytes(b for b, flag in zip(data, covered) if not flag))
    return result


def found(frame):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in
            drop_repeated(frame).collect()}


@pytest.mark.parametrize("table", ["documents", "made_up"])
def test_every_repeated_string_goes(request, table):
    texts, frame = request.getfixturevalue(table)
    assert found(frame) == expected(texts)


def test_borders_periods_and_partial_overlaps(spark, no_documents):
    draw = random.Random(11)
    base = "".join(draw.choices("abcdefgh ", k=600))
    texts = [base, base[:99], base[:100], base[1:101], "x" + base[250:350], base[300:420] + "é" + base[421:540],
             "ab" * 200, "ab" * 60 + "c", "c" * 100, "c" * 99, "c" * 101, base[:150] + base[:150], None, "", base]
    for _ in range(60):
        a, b = sorted(draw.choices(range(600), k=2))
        texts.append(draw.choice(["", "é", "zz"]).join([base[a:b], base[a // 2:b]]))
    order = draw.sample(range(1000), len(texts))
    rows = dict(zip(order, texts))
    frame = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(5)
    assert found(frame) == expected(rows)
    assert found(no_documents) == {}


@pytest.mark.parametrize("apart", [3, 31, 32, 64])
def test_swapped_bytes_are_another_string(spark, apart):
    """Passages of one window that differ only by two swapped digits."""
    draw = random.Random(apart)
    rows = {}
    for at in range(WINDOW - apart):
        passage = [*"".join(draw.choices("abcdefgh ", k=WINDOW))]
        for a, b in ("12", "21"):
            passage[at], passage[at + apart] = a, b
            rows[len(rows)] = "".join(passage)
    found_ = found(spark.createDataFrame(list(rows.items()), "doc_id long, text string").coalesce(1))
    assert found_ == expected(rows)


def test_windows_of_a_common_passage_are_dealt_evenly(spark):
    """A passage in every document, between other texts, must not fill one part."""
    draw = random.Random(3)
    common = "".join(draw.choices("abcdefgh ", k=150))
    rows = {i: "".join(draw.choices("ijklmn ", k=120)) + common + "".join(draw.choices("ijklmn ", k=120)) for i in range(400)}
    asks = np.array([(30, 121), (170, 261)], SPAN).view("<i8").tolist()
    docs = spark.createDataFrame([(i, text, asks) for i, text in rows.items()],
                                 "doc_id long, text string, asks array<long>")
    sizes = [r["n"] for r in single_windows(docs, 16).where("owner IS NOT NULL").groupBy("owner").agg(
        F.sum(F.octet_length("rows")).alias("n")).collect()]
    assert len(sizes) == 16 and max(sizes) < 1.3 * min(sizes)
    assert found(spark.createDataFrame(list(rows.items()), "doc_id long, text string")) == expected(rows)


def test_suffixes_and_windows_leave_the_disk_once_compared(spark, made_up):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("suffixes-*"))
    repeated_spans(made_up[1]).collect()
    [folder] = set(root.glob("suffixes-*")) - before
    kept = [set(spark.read.parquet(str(table)).columns) for table in folder.iterdir()]
    assert kept and all(columns == {"doc_id", "span", "ask"} for columns in kept)
