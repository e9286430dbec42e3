"""Deterministic keep-one-per-key against a sorted brute-force choice."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.operators.dedupe import descending, descending_text, keep_first


def brute(rows, key_idx, order):
    best = {}
    for r in rows:
        k = tuple(r[i] for i in key_idx)
        if k not in best or order(r) < order(best[k]):
            best[k] = r
    return sorted(best.values(), key=repr)


def nulls_first(v):
    return (v is not None, v if v is not None else 0)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_survivor_is_latest_then_smallest(spark, partitions):
    rnd = random.Random(partitions)
    rows = [(rnd.choice(["k1", "k2", None]), rnd.randint(1, 3), rnd.choice(["x", "y", None]),
             rnd.choice([1, 2, None])) for _ in range(60)]
    df = spark.createDataFrame(rows, "k string, ts int, a string, b int").repartition(partitions)
    got = keep_first(df, ["k"], descending(df, "ts"), rest=["a", "b"])
    expected = brute(rows, [0], lambda r: (-r[1], nulls_first(r[2]), nulls_first(r[3])))
    assert sorted(map(tuple, got.collect()), key=repr) == expected


def test_descending_text_orders_reverse_binary(spark):
    words = ["a", "ab", "b", "", "é", "Z", "aa"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r.s for r in df.orderBy(descending_text(F.col("s"))).collect()]
    assert got == sorted(words, key=lambda w: w.encode("utf-8"), reverse=True)


def test_hot_key_rows_are_reduced_before_the_shuffle(spark):
    df = spark.range(0, 2000).select(F.lit("guest").alias("k"), F.col("id").alias("v"))
    plan = keep_first(df, ["k"], [F.col("v")])._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
