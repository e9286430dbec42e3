"""Refunds, cancellations and order lines that look like unrecorded returns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import converted_amount, month_start, normalized_code, parse_price
from strata.operators.enrich import lookup_normalized
from strata.sources.landing import FILE, LANDED

RETURN_DETAILS = ["order_id", "item_seq", "kind", "return_ts", "refund_amount", "refund_currency", "reason"]


def latest_returns(landing: DataFrame, rates: DataFrame) -> DataFrame:
    """The latest landed row of every return, with its line number, amount and the rate of its currency.

    Ties go to the greatest file name, then to the smallest details, NULLs first.
    """
    latest = Window.partitionBy("return_id").orderBy(
        F.col(LANDED).desc_nulls_last(), F.col(FILE).desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in RETURN_DETAILS])
    kept = (landing.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank")
            .withColumns({"seq_no": F.col("item_seq").try_cast("int"), "amount": parse_price("refund_amount")}))
    return lookup_normalized(kept, rates, normalized_code("refund_currency"), "currency", ["inr_rate"])


def current_returns(landing: DataFrame, rates: DataFrame, target_rate: float) -> DataFrame:
    """The latest version of every return with its refund in the reporting currency.

    ``refund`` is NULL when the amount or its currency can't be read.
    """
    return latest_returns(landing, rates).select("return_id", *RETURN_DETAILS, "seq_no",
                         converted_amount("amount", "inr_rate", target_rate).alias("refund"))


def _same_line(fact: DataFrame, returns: DataFrame) -> Column:
    return (fact["transaction_id"] == returns["order_id"]) & (fact["seq_no"] == returns["seq_no"])


def returns_without_line(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns whose order line is not in the fact."""
    return returns.join(fact, _same_line(fact, returns), "left_anti")


def net_sales_after_returns(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Monthly net SGD, and what is left of it after refunds.

    A return counts once, in the month of its line's earliest date; without a
    line it counts nowhere.  Returns whose refund or line has no SGD amount are
    counted as unpriced and refund nothing.
    """
    lines = fact.select("transaction_id", "seq_no", "transaction_date", "net_amount_sgd")
    matched = returns.join(lines, _same_line(lines, returns)).groupBy("return_id", "refund").agg(
        month_start(F.min("transaction_date")).alias("month"), F.count("net_amount_sgd").alias("priced_lines"))
    unpriced = F.col("refund").isNull() | (F.col("priced_lines") == 0)
    none = F.lit(0).cast("bigint")
    refunds = matched.select("month", none.alias("net_sgd"), F.lit(1).alias("returns"),
                             unpriced.cast("int").alias("unpriced_returns"),
                             F.when(~unpriced, F.col("refund")).alias("refund_sgd"))
    sales = lines.select(month_start("transaction_date").alias("month"), F.col("net_amount_sgd").alias("net_sgd"),
                         F.lit(0).alias("returns"), F.lit(0).alias("unpriced_returns"), none.alias("refund_sgd"))
    figures = ["net_sgd", "returns", "unpriced_returns", "refund_sgd"]
    return (sales.unionByName(refunds).groupBy("month")
            .agg(*[F.coalesce(F.sum(c), none).cast("bigint").alias(c) for c in figures])
            .withColumn("net_after_returns_sgd", F.col("net_sgd") - F.col("refund_sgd")))


def refunds_above_paid(fact: DataFrame, returns: DataFrame, rates: DataFrame, target_rate: float,
                       tolerance: float = 0.005) -> DataFrame:
    """Order lines for which more was given back than was paid, in the reporting currency without rounding.

    ``returns`` are those of :func:`latest_returns`.  Refunds without an amount or
    rate count as returns but add nothing; lines that can't be priced are left out.
    Both sides are summed per line before they meet.
    """
    lines = lookup_normalized(fact, rates, normalized_code("unit_price_currency"), "currency", ["inr_rate"])
    paid = F.col("net_amount") * F.col("inr_rate") / F.lit(target_rate)
    per_line = (lines.groupBy("transaction_id", "seq_no")
                .agg(F.sum(paid).alias("paid_sgd"), F.bool_and(paid.isNotNull()).alias("priced")).where("priced"))
    refund = F.col("amount") * F.col("inr_rate") / F.lit(target_rate)
    given = returns.groupBy(F.col("order_id").alias("transaction_id"), "seq_no").agg(
        F.count("*").alias("returns"), F.coalesce(F.sum(refund), F.lit(0.0)).alias("refunded_sgd"))
    excess = F.col("refunded_sgd") - F.col("paid_sgd")
    return (per_line.join(given, ["transaction_id", "seq_no"]).where(excess > tolerance)
            .select("transaction_id", "seq_no", "returns", "paid_sgd", "refunded_sgd", excess.alias("excess_sgd")))


def return_candidates(facts: dict[str, DataFrame]) -> DataFrame:
    """Lines of the named facts with a negative net amount or more tax than the gross amount."""
    negative = F.coalesce(F.col("net_amount") < 0, F.lit(False))
    overtaxed = F.coalesce(F.col("tax_amount") > F.col("gross_amount"), F.lit(False))
    return reduce(DataFrame.unionByName, [
        fact.where(negative | overtaxed).select(
            F.lit(source).alias("source"), "transaction_id", "seq_no", "transaction_date", "customer_id",
            "product_id", "unit_price_currency", "quantity", "gross_amount", "discount_amount", "tax_amount",
            "net_amount", "net_amount_sgd", negative.alias("negative_net"), overtaxed.alias("tax_over_gross"))
        for source, fact in facts.items()])
