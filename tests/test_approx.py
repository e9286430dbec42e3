"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from strata.plans.retail import Retail


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_customers_daily(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r.transaction_date: r for r in jobs.approx_distinct_customers_daily(spark, folder).collect()}
    exact = (Retail.from_folder(spark, folder).gold_fact().groupBy("transaction_date")
             .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("customer_id").alias("c"),
                  F.countDistinct("transaction_id").alias("o")).collect())
    assert len(got) == len(exact)
    beyond = {"customers": 0, "orders": 0}
    for e in exact:
        g = got[e.transaction_date]
        assert g.lines == e.lines
        beyond["customers"] += abs(g.approx_customers - e.c) > 0.05 * e.c
        beyond["orders"] += abs(g.approx_orders - e.o) > 0.05 * e.o
    # The estimate may miss by more than 5% on at most one row in a hundred.
    assert all(n <= max(1, len(exact) // 100) for n in beyond.values()), beyond


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_column_cardinality(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    bronze = Retail.from_folder(spark, folder).bronze("order_items")
    got = {r.column_name: r for r in jobs.approx_column_cardinality(spark, folder).collect()}
    assert list(got) == bronze.columns
    exact = bronze.agg(*[F.countDistinct(c).alias(f"d{i}") for i, c in enumerate(bronze.columns)],
                       *[F.count_if(F.col(c).isNull()).alias(f"n{i}")
                         for i, c in enumerate(bronze.columns)]).collect()[0]
    for i, c in enumerate(bronze.columns):
        assert got[c].null_count == exact[f"n{i}"]
        assert abs(got[c].approx_distinct - exact[f"d{i}"]) <= 0.05 * exact[f"d{i}"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_are_within_one_percent_of_rank(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    fact = Retail.from_folder(spark, folder).gold_fact().where(F.col("net_amount").isNotNull())
    groups: dict = {}
    for r in fact.select(F.upper(F.trim("unit_price_currency")).alias("c"), "net_amount").collect():
        groups.setdefault(r.c, []).append(r.net_amount)
    got = jobs.approx_net_amount_quantiles(spark, folder).collect()
    assert {r.currency for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.currency])
        n = len(values)
        assert r.lines == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = max(1, math.ceil(p * n))
            assert hi >= lo, "value must come from the group"
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
