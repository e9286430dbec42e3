"""Evenness of the shards and how well they keep equal texts together."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.sharding import assign


@pytest.mark.parametrize("table", ["documents", "made_up", "no_documents"])
def test_rows_are_spread_evenly(request, table):
    given = request.getfixturevalue(table)
    texts, frame = given if isinstance(given, tuple) else ({}, given)
    rows = assign(frame).collect()
    slots = defaultdict(list)
    for row in rows:
        data = (texts[row["doc_id"]] or "").encode("utf-8")
        assert (row["size"], row["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        slots[row["shard"]].append(row["slot"])
    assert len(rows) == len(texts) and set(slots) <= set(range(24))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    sizes = [len(slots[s]) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1


def test_equal_texts_share_shards(spark):
    """A group of a third of all rows needs at least 8 of 24 shards, small groups one each."""
    paired = (F.col("id") % 3 == 1) & (F.col("id") < 1200)
    text = F.when(F.col("id") % 3 == 0, "common").when(
        paired, F.concat(F.lit("pair "), (F.col("id") / 6).cast("int"))).otherwise(F.col("id").cast("string"))
    docs = spark.range(7200).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = assign(docs).groupBy("text_crc32").agg(
        F.count("*").alias("n"), F.count_distinct("shard").alias("shards")).where("n > 1").collect()
    assert max(r["shards"] for r in found) <= 12
    pairs = [r["shards"] for r in found if r["n"] == 2]
    assert len(pairs) == 200 and sum(n == 1 for n in pairs) > 0.9 * len(pairs)


@pytest.mark.parametrize("rows, common, paired", [
    (7200, 0, 7200), (7200, 0, 6400), (7200, 2400, 4000), (7200, 2400, 720), (48, 0, 48), (7201, 2400, 4800)])
def test_groups_stay_whole_however_many_rows_are_linked(spark, rows, common, paired):
    """Only a group larger than a shard is divided; odd quotas leave one place without a partner in each shard."""
    place = F.col("id") - common
    text = F.when(place < 0, "common").when(place < paired, F.concat(F.lit("pair "), F.floor(place / 2))).otherwise(
        F.concat(F.lit("single "), "id"))
    docs = spark.range(rows).select(F.xxhash64("id").alias("doc_id"), text.alias("text"))
    found = assign(docs)
    sizes = [r["count"] for r in found.groupBy("shard").count().collect()]
    assert len(sizes) == 24 and max(sizes) - min(sizes) <= 1
    shards = found.join(docs, "doc_id").groupBy("text").agg(F.count("*").alias("n"), F.count_distinct("shard").alias("shards"))
    pairs = [r["shards"] for r in shards.where("n = 2").collect()]
    odd = sum(size % 2 for size in sizes)
    assert len(pairs) == paired // 2 and sum(n > 1 for n in pairs) <= (odd if common + paired >= rows - 1 else 0)
    assert all(r["shards"] <= 9 for r in shards.where("text = 'common'").collect())
