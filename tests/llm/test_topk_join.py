"""Top matches against brute force, on clustered, repeated, odd and very long vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from strata.llm.topk_join import JoinSizes, top_matches

SMALL = JoinSizes(cells=12, queries_per_group=5, rows_per_slice=40, least_slices=2, block_scores=200)
VECTORS = "vec_id bigint, embedding array<double>"


def expected(rows, is_query, k, scale=64):
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = {}
    for q in filter(is_query, whole):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        found |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return found


def collected(frame):
    return {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in frame.collect()}


@pytest.mark.parametrize("sizes", [JoinSizes(), SMALL])
def test_stored_vectors(spark, data_root, sizes):
    frame = spark.read.parquet(f"{data_root}/odd/embeddings.parquet")
    rows = {r["vec_id"]: r["embedding"] for r in frame.collect()}
    found = collected(top_matches(frame, F.col("vec_id") % 20 == 0, sizes=sizes))
    assert found == expected(rows, lambda i: i % 20 == 0, 20)


@pytest.mark.parametrize("reach", [1.0, 3000.0, 5e6])
def test_clusters_ties_and_odd_vectors(spark, reach):
    """Tight clusters, one vector in a third of all rows, and vectors that cannot be compared."""
    draw = random.Random(3)
    centres = [[draw.gauss(0, reach) for _ in range(6)] for _ in range(8)]
    rows = {i: [x + draw.gauss(0, reach / 50) for x in centres[i % 8]] for i in range(300)}
    rows |= {i: centres[0] for i in range(300, 450)}
    rows |= {450: None, 451: [], 452: [1.0], 453: [math.nan] * 6, 454: [math.inf] + [0.0] * 5, 455: [None, 1.0], 456: [0.0] * 6}
    frame = spark.createDataFrame(list(rows.items()), VECTORS).repartition(5)
    found = collected(top_matches(frame, F.col("vec_id") % 3 == 0, k=7, sizes=SMALL))
    assert found == expected(rows, lambda i: i % 3 == 0, 7)


def test_few_rows_no_queries_and_clashing_columns(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None)], VECTORS)
    clashing = frame.selectExpr("*", "1 AS rank", "2 AS score", "true AS is_query", "'x' AS vector")
    assert collected(top_matches(clashing, F.col("vec_id") == 1)) == {(1, 1): (2, 2048)}
    assert top_matches(frame, F.lit(False)).count() == 0
    assert top_matches(frame.where("vec_id > 2"), F.lit(True)).count() == 0
    assert top_matches(frame.limit(0), F.lit(True)).count() == 0
