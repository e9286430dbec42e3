"""How customers change, come back and combine products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import month_start
from strata.sources.landing import FILE, LANDED
from strata.sources.lookups import broadcast_if_small

CUSTOMER_DETAILS = ["phone", "country_code", "country", "state"]


def customer_history(landing: DataFrame) -> DataFrame:
    """Every version of each customer's details with its period of validity.

    Rows of one customer that landed together are one state: the greatest file
    name wins, then the smallest details, NULLs first.  A state that equals the
    one before it starts no version; details that come back later do.
    """
    together = Window.partitionBy("customer_id", LANDED).orderBy(
        F.col(FILE).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in CUSTOMER_DETAILS])
    states = (landing.where("customer_id IS NOT NULL")
              .withColumn("_rank", F.row_number().over(together)).where("_rank = 1"))
    in_time = Window.partitionBy("customer_id").orderBy(LANDED)
    details = F.struct(*CUSTOMER_DETAILS)
    versions = states.withColumn("_same", details.eqNullSafe(F.lag(details).over(in_time))).where("NOT _same")
    until = F.lead(LANDED).over(in_time)
    last = F.lead(F.lit(True)).over(in_time).isNull()
    return versions.select(
        "customer_id", F.row_number().over(in_time).alias("version"), *CUSTOMER_DETAILS,
        F.col(LANDED).alias("valid_from"), until.alias("valid_to"), last.alias("is_current"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy in later months.

    A customer's months are gathered as a set, which is bounded by the calendar
    and combined before the shuffle, so a customer with very many lines is cheap.
    """
    def number(month: Column) -> Column:
        return F.year(month) * 12 + F.month(month)

    months = (fact.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL").groupBy("customer_id")
              .agg(F.collect_set(month_start("transaction_date")).alias("months")))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counted = active.groupBy(
        "cohort_month", (number(F.col("month")) - number(F.col("cohort_month"))).alias("months_since")
    ).agg(F.count("*").alias("active_customers"))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size"))


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance.

    ``lift`` is 1 when two products meet as often as independent ones would.
    """
    baskets = (fact.where("transaction_id IS NOT NULL AND product_id IS NOT NULL")
               .select("transaction_id", "product_id").distinct())
    orders = baskets.agg(F.count_distinct("transaction_id")).scalar()
    per_product = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    left = baskets.withColumnRenamed("product_id", "product_a")
    right = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (left.join(right, "transaction_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    lift = (F.col("orders_together").cast("double") * orders
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def lines_with_customer_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Every order line with its customer's details as they were when the order was placed.

    ``history`` is that of :func:`customer_history`.  Orders older than the first
    version take it, with ``known_then`` false.  Lines without a time or a known
    customer keep NULL details.
    """
    def utc(name: str) -> Column:
        return F.col(name).cast("timestamp")

    first = F.col("version") == 1
    versions = broadcast_if_small(history.select(
        F.col("customer_id").alias("_customer"), "version", "country", "state", utc("valid_from").alias("_from"),
        F.when(~first, utc("valid_from")).alias("_since"), utc("valid_to").alias("_until")))
    at = F.col("transaction_ts")
    valid = ((F.col("customer_id") == F.col("_customer")) & at.isNotNull()
             & (F.col("_since").isNull() | (F.col("_since") <= at)) & (F.col("_until").isNull() | (F.col("_until") > at)))
    return fact.join(versions, valid, "left").select(
        "transaction_id", "seq_no", "transaction_ts", "customer_id", "net_amount_sgd", "version", "country", "state",
        (F.col("_from") <= at).alias("known_then"))


def customer_activity(fact: DataFrame) -> DataFrame:
    """Per customer: latest order date, distinct orders and net SGD."""
    return (fact.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL").groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_date"), F.count_distinct("transaction_id").alias("orders"),
        F.coalesce(F.sum("net_amount_sgd"), F.lit(0)).cast("bigint").alias("net_sgd")))


def rfm_scores(activity: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought.

    A customer's score is one more than the fifths of all customers that do
    strictly worse.  Only the values at which a score begins are looked for: equal
    values are counted first, and running counts are taken in ranges of values, so
    customers are never sorted in one place.
    """
    latest, customers = activity.agg(F.max("last_date"), F.count("*")).first()
    measured = activity.select("customer_id", F.datediff(F.lit(latest), "last_date").alias("days_since"), "orders", "net_sgd")
    better = {"recency_score": -F.col("days_since").cast("bigint"), "frequency_score": F.col("orders"),
              "monetary_score": F.col("net_sgd")}
    values = (measured.select(F.explode(F.create_map(*[x for name, v in better.items() for x in (F.lit(name), v)]))
                              .alias("score", "value")).groupBy("score", "value").agg(F.count("*").alias("n")))
    cuts = values.groupBy("score").agg(F.percentile_approx("value", [i / 64 for i in range(1, 64)])).collect()
    limits = {name: [None] * 4 for name in better}
    if cuts:
        of = F.create_map(*[x for name, found in cuts for x in (F.lit(name), F.array(*map(F.lit, found)))])
        ranged = values.withColumn("range", F.size(F.filter(of[F.col("score")], lambda cut: cut < F.col("value"))))
        before = Window.rowsBetween(Window.unboundedPreceding, -1)
        ranges = ranged.groupBy("score", "range").agg(F.sum("n").alias("n")).select(
            "score", "range", F.coalesce(F.sum("n").over(before.partitionBy("score").orderBy("range")), F.lit(0)).alias("lower"))
        inside = F.coalesce(F.sum("n").over(before.partitionBy("score", "range").orderBy("value")), F.lit(0))
        worse = 5 * (F.col("lower") + F.col("inside"))
        found = (ranged.withColumn("inside", inside).join(broadcast_if_small(ranges), ["score", "range"]).groupBy("score")
                 .agg(*[F.min(F.when(worse >= fifth * customers, F.col("value"))) for fifth in range(1, 5)]))
        limits |= {row[0]: list(row[1:]) for row in found.collect()}
    return measured.select("*", *[
        sum([F.when(value >= limit, 1).otherwise(0) for limit in limits[name] if limit is not None], F.lit(1)).alias(name)
        for name, value in better.items()])
