"""Importance resampling against a plain version of its definition."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from strata.llm import importance
from strata.llm.importance import Resampling, resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def expected(texts, target, plan):
    def words(text):
        return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    def runs(text):
        found = words(text)
        return [zlib.crc32(" ".join(found[i:i + n]).encode()) % plan.buckets
                for n in range(1, plan.longest_run + 1) for i in range(len(found) - n + 1)]

    s, t = Counter(b for x in texts.values() for b in runs(x)), Counter(b for x in target for b in runs(x))
    s_all, t_all = sum(s.values()) + plan.buckets, sum(t.values()) + plan.buckets
    rows = {}
    for i, text in texts.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in runs(text))
        h = int(hashlib.sha256(f"{plan.seed}:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(runs(text)), weight, weight + noise, None]
    able = sorted((i for i in texts if len(words(texts[i])) >= plan.least_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:len(able) * plan.percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


@pytest.mark.parametrize("table, plan", [
    ("documents", Resampling()), ("made_up", Resampling(longest_run=3, buckets=97, percent=35, least_words=2))])
def test_weights_and_ranks_match_the_definition(spark, request, data_root, monkeypatch, table, plan):
    monkeypatch.setattr(importance, "PIECE_BYTES", 1000)
    texts, frame = request.getfixturevalue(table)
    target = spark.read.parquet(f"{data_root}/odd/benchmark.parquet")
    found = {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"])
             for r in resample(frame, target, plan).collect()}
    assert found == expected(texts, [r["text"] for r in target.collect()], plan)


def test_no_documents_no_target_and_clashing_columns(spark, no_documents, made_up):
    texts, frame = made_up
    assert resample(no_documents, frame).count() == 0
    clashing = frame.selectExpr("doc_id", "text", "doc_id AS id", "'x' AS rank", "0 AS weight", "1 AS score")
    plan = Resampling(percent=50, least_words=1)
    found = {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"])
             for r in resample(clashing, no_documents, plan).collect()}
    assert found == expected(texts, [], plan)
