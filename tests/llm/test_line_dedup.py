"""Shared-line removal against a plain Python version."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.line_dedup import LOWER, SPACES, UPPER, LineRuns, drop_shared_lines
from strata.llm.shared import Scratch

ASCII_LOWER = str.maketrans(UPPER, LOWER)


def expected(texts, min_chars=40, min_docs=5):
    holders = defaultdict(set)
    lines = {i: [(line, line.strip(SPACES).translate(ASCII_LOWER)) for line in (text or "").split("\n")]
             for i, text in texts.items()}
    for i, found in lines.items():
        for _, key in found:
            if len(key) >= min_chars:
                holders[key].add(i)
    result = {}
    for i, found in lines.items():
        kept = [line for line, key in found if len(holders[key]) < min_docs or max(holders[key]) == i]
        result[i] = (len(found), len(found) - len(kept), "\n".join(kept))
    return result


@pytest.mark.parametrize("table", ["documents", "made_up"])
def test_shared_lines_stay_in_the_last_document_only(request, table):
    texts, frame = request.getfixturevalue(table)
    found = {row[0]: tuple(row)[1:] for row in drop_shared_lines(frame).collect()}
    assert found == expected(texts)
    assert any(dropped for _, dropped, _ in found.values())


def test_no_rows_and_nothing_shared(no_documents, spark):
    assert drop_shared_lines(no_documents).count() == 0
    one = spark.createDataFrame([(1, "x\ny", "other")], "doc_id long, text string, key string")
    assert [tuple(r) for r in drop_shared_lines(one).collect()] == [(1, 2, 0, "x\ny")]


def test_runs_keep_the_first_holder_and_compact(spark):
    runs = LineRuns(Scratch(spark, "runs"), fanout=2)
    for holder in range(5):
        runs.add(spark.range(holder, holder + 3).select(
            F.col("id").cast("string").cast("binary").alias("key"), F.lit(holder).alias("holder")))
    assert len(runs.runs()) < 5
    found = sorted((int(bytes(r["key"]).decode()), r["holder"]) for r in runs.holders().collect())
    assert found == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 2), (5, 3), (6, 4)]
