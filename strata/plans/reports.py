"""Sales reports over the gold fact, the gold dimensions and the reporting view.

Every report is one declarative aggregation; Spark combines partial
aggregates on the map side, so hot keys (a guest account holding a tenth of
all lines, a best-selling product) are reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import converted_amount, month_start, normalized_code
from strata.operators.enrich import lookup_normalized
from strata.plans.layers import FACT_COLUMNS
from strata.sources.lookups import broadcast_if_small


def _lines() -> F.Column:
    return F.count(F.lit(1)).alias("lines")


def _sum_sgd() -> F.Column:
    return F.sum("net_amount_sgd").alias("net_sgd")


def net_sales_sgd_by_channel(fact: DataFrame) -> DataFrame:
    """Lines, net SGD and lines lacking an SGD amount, per raw channel."""
    return fact.groupBy("channel").agg(
        _lines(), _sum_sgd(),
        F.count_if(F.col("net_amount_sgd").isNull()).alias("null_sgd_lines"))


def daily_net_sales_sgd(fact: DataFrame) -> DataFrame:
    """Per transaction date: lines, distinct orders, net SGD and gross amount."""
    return fact.groupBy("transaction_date").agg(
        _lines(), F.countDistinct("transaction_id").alias("orders"), _sum_sgd(),
        F.sum("gross_amount").cast("double").alias("gross"))


def monthly_sales_by_region(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month and customer region: joined lines, distinct customers, net SGD."""
    joined = fact.select("customer_id", "transaction_date", "net_amount_sgd").join(
        customers.select("customer_id", "region"), "customer_id", "inner")
    return joined.groupBy(month_start("transaction_date").alias("month"), "region").agg(
        _lines(), F.countDistinct("customer_id").alias("customers"), _sum_sgd())


def sales_by_brand_category(view: DataFrame) -> DataFrame:
    """Per category and brand name: lines, units and net SGD."""
    return view.groupBy("category_name", "brand_name").agg(
        _lines(), F.sum("quantity").cast("bigint").alias("units"), _sum_sgd())


def coupon_usage_by_channel(fact: DataFrame) -> DataFrame:
    """Per channel and coupon, over lines with a coupon: lines, orders, discount."""
    return (fact.where(F.col("coupon_flag") == 1)
            .groupBy("channel", "coupon_code")
            .agg(_lines(), F.countDistinct("transaction_id").alias("orders"),
                 F.sum("discount_amount").alias("discount_total")))


def weekend_weekday_sales(view: DataFrame) -> DataFrame:
    """Per year and weekend flag: lines, days, net SGD and mean SGD per line."""
    return view.groupBy("year", "is_weekend").agg(
        _lines(), F.countDistinct("transaction_date").alias("days"), _sum_sgd(),
        F.avg("net_amount_sgd").cast("double").alias("avg_net_sgd_per_line"))


def hourly_sales_profile(view: DataFrame) -> DataFrame:
    """Per hour of day and channel: lines and net SGD."""
    return view.groupBy("hour_of_day", "channel").agg(_lines(), _sum_sgd())


def top_products_by_month(view: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest net SGD in each month.

    Ties rank by product id.  The ``row_number() <= n`` filter lets Spark
    keep only the top ``n`` per month inside each task before the shuffle.
    """
    monthly = (view.where(F.col("net_amount_sgd").isNotNull()
                          & F.col("transaction_date").isNotNull())
               .groupBy(month_start("transaction_date").alias("month"), "product_id")
               .agg(_sum_sgd(), _lines()))
    w = Window.partitionBy("month").orderBy(F.col("net_sgd").desc(), F.col("product_id").asc())
    return (monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("month", F.col("rank").cast("int"), "product_id", "net_sgd", "lines"))


def currency_mix(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Per raw currency text: its lookup key, whether a rate exists, lines and amounts."""
    per_text = fact.groupBy("unit_price_currency").agg(
        _lines(), F.sum("net_amount").cast("double").alias("net_local"), _sum_sgd())
    known = rates.select(F.col("currency").alias("_rate_code")).distinct()
    out = (per_text.withColumn("normalized", normalized_code("unit_price_currency"))
           .join(broadcast_if_small(known), F.col("normalized") == F.col("_rate_code"), "left"))
    return out.select("unit_price_currency", "normalized",
                      F.col("_rate_code").isNotNull().alias("has_rate"),
                      "lines", "net_local", "net_sgd")


def customer_spend_summary(fact: DataFrame) -> DataFrame:
    """Per customer: orders, lines, net SGD and first and last order date."""
    return (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.countDistinct("transaction_id").alias("orders"), _lines(), _sum_sgd(),
                 F.min("transaction_date").alias("first_date"),
                 F.max("transaction_date").alias("last_date")))


def order_level_totals(fact: DataFrame) -> DataFrame:
    """Gold lines rolled up to whole orders."""
    return (fact.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
            .agg(_lines(), F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("gross_amount").cast("double").alias("gross"),
                 F.sum("discount_amount").alias("discount"), _sum_sgd(),
                 F.min("channel").alias("channel")))


def quarterly_sales_by_country(view: DataFrame) -> DataFrame:
    """Per quarter label and raw customer country: lines and net SGD."""
    return view.groupBy("quarter", "country").agg(_lines(), _sum_sgd())


def discount_depth_distribution(fact: DataFrame) -> DataFrame:
    """Lines, discount and gross per 10-point discount band.

    NULL is its own band, which also takes percents too large for an integer.
    """
    band = F.when(F.abs("discount_percent") < F.lit(float((1 << 31) - 10)),
                  (F.floor(F.col("discount_percent") / F.lit(10.0)) * 10).cast("int"))
    return fact.groupBy(band.alias("band")).agg(
        _lines(), F.sum("discount_amount").alias("discount_total"),
        F.sum("gross_amount").cast("double").alias("gross"))


def net_amount_inr(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Each fact line's net amount in whole Indian rupees (the rates' base currency)."""
    priced = lookup_normalized(fact, rates, normalized_code("unit_price_currency"),
                               "currency", ["inr_rate"])
    return priced.select("transaction_id", "seq_no", "unit_price_currency", "net_amount",
                         converted_amount("net_amount", "inr_rate").alias("net_amount_inr"))


def fact_preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows in a stable order (transaction, line, time, rest).

    ``orderBy(...).limit(n)`` runs as a per-partition top-``n`` and a merge,
    never a full sort.
    """
    lead = ["transaction_id", "seq_no", "transaction_ts"]
    order = lead + [c for c in FACT_COLUMNS if c not in lead]
    return fact.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def approx_distinct_customers_daily(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact lines and HyperLogLog++ estimates of customers and orders."""
    return fact.groupBy("transaction_date").agg(
        _lines(), F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.approx_count_distinct("transaction_id", rsd).alias("approx_orders"))


def approx_net_amount_quantiles(fact: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                                accuracy: int = 10_000) -> DataFrame:
    """Per normalized currency: exact lines and approximate net-amount quantiles.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error at
    most 1/``accuracy`` of the group size), so a hot currency never needs
    its values gathered in one place.
    """
    q = F.percentile_approx("net_amount", list(probabilities), accuracy)
    per = (fact.where(F.col("net_amount").isNotNull())
           .groupBy(normalized_code("unit_price_currency").alias("currency"))
           .agg(_lines(), q.alias("_q")))
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return per.select("currency", "lines",
                      *[F.col("_q")[i].cast("double").alias(nm) for i, nm in enumerate(names)])


def monthly_channel_mix(fact: DataFrame) -> DataFrame:
    """Per month and raw channel: net SGD and its share of the month's net SGD.

    Lines without an SGD amount or a date are left out; the share is NULL
    when the month's total is zero.
    """
    monthly = (fact.where(F.col("net_amount_sgd").isNotNull()
                          & F.col("transaction_date").isNotNull())
               .groupBy(month_start("transaction_date").alias("month"), "channel")
               .agg(_lines(), _sum_sgd()))
    total = F.sum("net_sgd").over(Window.partitionBy("month"))
    return monthly.withColumn(
        "share", F.when(total != 0, F.col("net_sgd") / total).cast("double"))


def monthly_prices(quotes: DataFrame) -> DataFrame:
    """Per ticker and month: trading days, lowest and highest price, last close and volume.

    Columns may hold text or numbers; what is no finite number counts as
    missing.  Quotes without a ticker or a valid date are left out.
    """
    def number(name: str) -> F.Column:
        value = F.col(name).cast("string").try_cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)

    # Volumes are stored as doubles if any of them has a fraction.
    volume = number("volume")
    whole = F.coalesce(F.col("volume").cast("string").try_cast("bigint"),
                       F.when(volume % 1 == 0, volume).try_cast("bigint"))
    day = F.try_to_date(F.col("trade_date").cast("string"), "yyyy-MM-dd")
    rows = quotes.select("ticker", day.alias("day"), *[number(c).alias(c) for c in ("low", "high", "close")],
                         whole.alias("volume"))
    priced = F.when(F.col("close").isNotNull(), F.struct("day", "close"))
    return (rows.where("ticker IS NOT NULL AND day IS NOT NULL")
            .groupBy("ticker", month_start("day").alias("month"))
            .agg(F.count_distinct("day").alias("trading_days"), F.min("low").alias("low"), F.max("high").alias("high"),
                 F.max(priced)["close"].alias("last_close"), F.sum("volume").alias("volume")))


def monthly_sales_as_reported(versions: DataFrame) -> DataFrame:
    """Each month's lines and net SGD as they were known at the end of every later month.

    ``versions`` are fact rows with the months from and before which they count.
    Every version adds to the month it lands in and is taken off in the month that
    replaces it; running sums over those changes give each month's view.
    """
    sales = month_start("transaction_date").alias("sales_month")
    net = F.coalesce("net_amount_sgd", F.lit(0))
    steps = F.array(F.struct(F.col("known_from").alias("known"), F.lit(1).alias("lines"), net.alias("net")),
                    F.struct(F.col("known_until").alias("known"), F.lit(-1).alias("lines"), (-net).alias("net")))
    changes = (versions.select(sales, F.explode(steps).alias("step")).where("step.known IS NOT NULL")
               .groupBy("sales_month", F.col("step.known").alias("known_month"))
               .agg(F.sum("step.lines").alias("lines"), F.sum("step.net").alias("change_sgd")))
    # From here on there is one row for each pair of months at most.
    last = changes.withColumn("last", F.max("known_month").over(Window.partitionBy(F.lit(0))))
    grid = last.groupBy("sales_month", "last").agg(F.min("known_month").alias("first")).select(
        "sales_month", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("known_month"))
    none = F.lit(0).cast("bigint")
    shown = (grid.select("sales_month", "known_month", none.alias("lines"), none.alias("change_sgd")).unionByName(changes)
             .groupBy("sales_month", "known_month").agg(F.sum("lines").alias("lines"), F.sum("change_sgd").alias("change_sgd")))
    so_far = Window.partitionBy("sales_month").orderBy("known_month")
    return shown.select("known_month", "sales_month", F.sum("lines").over(so_far).alias("lines"),
                        F.sum("change_sgd").over(so_far).alias("net_sgd"), "change_sgd")
