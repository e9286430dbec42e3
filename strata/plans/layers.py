"""Bronze, silver and gold transforms of the retail store.

All functions are pure ``DataFrame -> DataFrame`` transforms; jobs in
:mod:`strata.plans.jobs` decide what is written where.  Composed lazily, the
whole chain from landing to report is one plan, so Catalyst prunes every
column a report does not use down to the landing scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import (
    converted_amount, date_key, discount_amount, fix_sign, gross_amount, keep_alphanumeric,
    month_name, net_amount, normalized_code, parse_amount, parse_date, parse_decimal_comma,
    parse_number_word, parse_percent, parse_price, parse_timestamp, parse_with_unit,
    presence_flag, quarter_label, recode, week_label, weekend_flag,
)
from strata.operators.dedupe import keep_first
from strata.operators.enrich import MATCHED, enrich, lookup_normalized
from strata.plans import specs
from strata.plans.specs import Entity
from strata.session import bound_scan_tasks
from strata.sources.landing import FILE, LANDED, with_lineage
from strata.sources.lookups import broadcast_if_small, single_value

# ---------------------------------------------------------------- bronze


def bronze(entity: Entity, landing: DataFrame, at: Column | None = None,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed lines as the entity's bronze table: declared columns plus audit.

    Values are kept exactly as landed (no trimming, re-casing or dedupe).
    ``keep`` names further landing columns to carry.
    """
    return with_lineage(landing, entity.schema, file_as=entity.file_as, time_as=entity.time_as,
                        time_first=entity.time_first, at=at, keep=keep)


# ---------------------------------------------------------------- silver


def file_order(landing_times: DataFrame) -> DataFrame:
    """Rank landed files: latest landing first, then greatest file name.

    Returns ``file_name`` with two ascending sort keys, ``_o_time`` (negated
    landing time) and ``_o_tie`` (rank among files landed at the same
    instant).  The table has one row per file, so ranking it is cheap and the
    survivor rule never has to compare file-name texts per row.
    """
    tie = Window.partitionBy(LANDED).orderBy(F.col(FILE).desc())
    return landing_times.select(
        F.col(FILE).alias("_fo_file"),
        (-F.unix_micros(F.col(LANDED).cast("timestamp"))).alias("_o_time"),
        F.row_number().over(tie).alias("_o_tie"))


def _with_file_order(df: DataFrame, file_col: str, landing_times: DataFrame) -> DataFrame:
    ranked = broadcast_if_small(file_order(landing_times))
    joined = df.join(ranked, F.col(file_col) == F.col("_fo_file"), "left").drop("_fo_file")
    # A file missing from the landing log ranks after every logged file.
    return joined.fillna({"_o_time": (1 << 62), "_o_tie": 0})


def latest_file_first() -> list[Column]:
    """Sort keys that put rows of the latest-landed file first."""
    return [F.col("_o_time"), F.col("_o_tie")]


def silver_brands(bronze_brands: DataFrame) -> DataFrame:
    """Trim names, strip symbols from codes, map spelt-out category names to codes."""
    return bronze_brands.withColumns({
        "brand_name": F.trim("brand_name"),
        "brand_code": keep_alphanumeric("brand_code"),
        "category_code": recode("category_code", specs.CATEGORY_CODE_FIXES),
    })


def silver_category(bronze_category: DataFrame, landing_times: DataFrame) -> DataFrame:
    """One row per raw code (latest-landed file wins), then upper-case the code.

    The dedupe runs before the case change, so ``toy`` and ``TOY`` both
    survive as ``TOY``.
    """
    timed = _with_file_order(bronze_category, "_source_file", landing_times)
    kept = keep_first(timed, ["category_code"], latest_file_first(), rest=["category_name"],
                      columns=bronze_category.columns)
    return kept.withColumn("category_code", F.upper("category_code"))


def silver_products(bronze_products: DataFrame) -> DataFrame:
    """Parse weight and length, upper-case codes, fix materials and rating signs."""
    return bronze_products.withColumns({
        "weight_grams": parse_with_unit("weight_grams", "g", "int"),
        "length_cm": parse_decimal_comma("length_cm", "float"),
        "category_code": F.upper("category_code"),
        "brand_code": F.upper("brand_code"),
        "material": recode("material", specs.MATERIAL_FIXES),
        "rating_count": fix_sign("rating_count", 0),
    })


def silver_customers(bronze_customers: DataFrame) -> DataFrame:
    """Drop rows without a customer id; a missing phone becomes ``Not Available``."""
    return (bronze_customers.dropna(subset=["customer_id"])
            .fillna(specs.NOT_AVAILABLE, subset=["phone"]))


def silver_calendar(bronze_calendar: DataFrame, landing_times: DataFrame) -> DataFrame:
    """Parse dates, keep one row per date, title-case day names, build labels.

    All unparseable dates form one NULL group; the survivor is the row whose
    file landed latest, then the greatest file name, then the smallest raw
    values.
    """
    timed = _with_file_order(bronze_calendar, "_source_file", landing_times)
    timed = timed.withColumn("_date", parse_date("date", specs.CALENDAR_DATE_FORMAT))
    kept = keep_first(timed, ["_date"], latest_file_first(),
                      rest=["date", "year", "day_name", "quarter", "week_of_year"],
                      columns=["_date"] + bronze_calendar.columns)
    return kept.select(
        F.col("_date").alias("date"), "year",
        F.initcap("day_name").alias("day_name"),
        quarter_label("quarter", "year").alias("quarter"),
        week_label("week_of_year", "year").alias("week"),
        "_ingested_at", "_source_file")


ORDER_ITEM_KEY = ["order_id", "item_seq"]
ORDER_ITEM_REPAIRED = ["dt", "order_ts", "item_seq", "quantity", "unit_price",
                       "discount_pct", "tax_amount"]


def order_item_survivors(bronze_items: DataFrame, landing_times: DataFrame | None = None) -> DataFrame:
    """One raw row per raw (order_id, item_seq), NULL equal to NULL.

    The survivor's file landed latest, then has the greatest file name, then
    the smallest remaining raw values (NULLs first).  Rows that carry
    ``landed_at`` are ranked by it; for a stored table without it,
    ``landing_times`` gives each file's.  Spark cuts each key to its first row
    in every task before the shuffle, so hot keys stay cheap; tasks are kept small
    enough to sort their lines in memory.
    """
    bound_scan_tasks(bronze_items.sparkSession)
    columns = bronze_items.columns
    if LANDED not in columns:
        bronze_items = bronze_items.join(landing_times.select(
            F.col(FILE).alias("file_name"), LANDED), "file_name", "left")
    rest = [F.col(c).asc_nulls_first() for c in specs.ORDER_ITEMS.columns if c not in ORDER_ITEM_KEY]
    latest = Window.partitionBy(*ORDER_ITEM_KEY).orderBy(
        F.col(LANDED).desc_nulls_last(), F.col("file_name").desc_nulls_last(), *rest)
    return bronze_items.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").select(columns)


def repaired_order_item_columns() -> dict[str, Column]:
    """The silver repairs of raw order-item text, as column expressions."""
    return {
        "quantity": parse_number_word("quantity", specs.NUMBER_WORDS),
        "unit_price": parse_price("unit_price", "$"),
        "discount_pct": parse_percent("discount_pct"),
        "coupon_code": F.lower(F.trim("coupon_code")),
        "channel": recode("channel", specs.CHANNEL_LABELS),
        "dt": parse_date("dt", specs.ORDER_DATE_FORMAT),
        "order_ts": parse_timestamp("order_ts", specs.ORDER_TS_FORMATS),
        "item_seq": F.col("item_seq").try_cast("int"),
        "tax_amount": parse_amount("tax_amount"),
    }


def silver_order_items(bronze_items: DataFrame, landing_times: DataFrame | None = None,
                       processed_at: Column | None = None) -> DataFrame:
    """Dedupe on the raw key, then repair and type every dirty column."""
    survivors = order_item_survivors(bronze_items, landing_times).drop(LANDED)
    stamp = F.current_timestamp() if processed_at is None else processed_at
    return (survivors.withColumns(repaired_order_item_columns())
            .withColumn("processed_time", stamp))


# ---------------------------------------------------------------- gold


def order_item_versions(landing: DataFrame) -> DataFrame:
    """Each order item as it was known at the end of every month in which a version of it landed.

    Repaired like :func:`silver_order_items`, with the months from which
    (``known_from``) and before which (``known_until``, NULL for the newest) it counts.
    """
    bound_scan_tasks(landing.sparkSession)
    month = F.trunc(F.col(LANDED).cast("date"), "month")
    rest = [F.col(c).asc_nulls_first() for c in specs.ORDER_ITEMS.columns if c not in ORDER_ITEM_KEY]
    latest = Window.partitionBy(*ORDER_ITEM_KEY, "known_from").orderBy(
        F.col(LANDED).desc_nulls_last(), F.col(FILE).desc_nulls_last(), *rest)
    versions = (landing.withColumn("known_from", month).withColumn("_rank", F.row_number().over(latest))
                .where("_rank = 1").drop("_rank"))
    replaced = F.lead("known_from").over(Window.partitionBy(*ORDER_ITEM_KEY).orderBy("known_from"))
    return versions.withColumn("known_until", replaced).withColumns(repaired_order_item_columns())


def reporting_rate(rates: DataFrame, currency: str = specs.REPORTING_CURRENCY) -> float:
    """The base-currency rate of the reporting currency (exactly one must exist)."""
    return float(single_value(rates.where(F.col("currency") == currency), "inr_rate",
                              f"rate for {currency}"))


FACT_COLUMNS = [
    "date_id", "transaction_date", "transaction_ts", "transaction_id", "customer_id", "seq_no",
    "product_id", "channel", "coupon_code", "coupon_flag", "unit_price_currency", "quantity",
    "unit_price", "gross_amount", "discount_percent", "discount_amount", "tax_amount",
    "net_amount", "net_amount_sgd"]


def gold_fact_order_items(silver_items: DataFrame, rates: DataFrame,
                          target_rate: float | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Measures, date key, coupon flag and SGD amount, with BI column names, and the ``keep`` columns."""
    target = reporting_rate(rates) if target_rate is None else target_rate
    measured = silver_items.withColumns({"gross_amount": gross_amount("quantity", "unit_price")})
    measured = measured.withColumn("discount_amount",
                                   discount_amount("gross_amount", "discount_pct"))
    measured = measured.withColumns({
        "net_amount": net_amount("gross_amount", "discount_amount", "tax_amount"),
        "date_id": date_key("dt"),
        "coupon_flag": presence_flag("coupon_code"),
    })
    priced = lookup_normalized(measured, rates, normalized_code("unit_price_currency"),
                               "currency", ["inr_rate"])
    return priced.select(
        "date_id", F.col("dt").alias("transaction_date"),
        F.col("order_ts").alias("transaction_ts"), F.col("order_id").alias("transaction_id"),
        "customer_id", F.col("item_seq").alias("seq_no"), "product_id", "channel",
        "coupon_code", "coupon_flag", "unit_price_currency", "quantity", "unit_price",
        "gross_amount", F.col("discount_pct").alias("discount_percent"), "discount_amount",
        "tax_amount", "net_amount",
        converted_amount("net_amount", "inr_rate", target).alias("net_amount_sgd"), *keep)


PRODUCT_COLUMNS = ["product_id", "sku", "category_code", "category_name", "brand_code",
                   "brand_name", "color", "size", "material", "weight_grams", "length_cm",
                   "width_cm", "height_cm", "rating_count", "file_name", "ingest_timestamp"]


def brand_categories(silver_brands_df: DataFrame, silver_category_df: DataFrame) -> DataFrame:
    """Each brand paired with each category of the same code; unknown categories drop."""
    return (silver_brands_df.alias("b")
            .join(silver_category_df.alias("c"),
                  F.col("b.category_code") == F.col("c.category_code"), "inner")
            .select("b.brand_code", "b.brand_name", "c.category_name"))


def gold_dim_products(products: DataFrame, brands: DataFrame, category: DataFrame,
                      *, keep_match_flag: bool = False) -> DataFrame:
    """Products with brand and category names; lookup misses say ``Not Available``.

    A product's ``category_code`` is its own while ``category_name`` comes
    from its brand's category.  Repeated brand or category codes multiply rows.
    """
    bc = broadcast_if_small(brand_categories(brands, category))
    joined = enrich(products, bc, ["brand_code"],
                    {"category_name": specs.NOT_AVAILABLE, "brand_name": specs.NOT_AVAILABLE},
                    keep_match_flag=True)
    cols = PRODUCT_COLUMNS + ([MATCHED] if keep_match_flag else [])
    return joined.select(*cols)


def gold_dim_customers(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Customers with a sales region by exact country and state; misses are ``Other``."""
    region = broadcast_if_small(regions.select("country", "state", "region"))
    return enrich(customers, region, ["country", "state"], {"region": specs.OTHER_REGION})


def gold_dim_date(calendar: DataFrame) -> DataFrame:
    """Date dimension with an integer key, month name and weekend flag."""
    return calendar.select(
        date_key("date").alias("date_id"), "date", "year", month_name("date").alias("month_name"),
        "day_name", weekend_flag("day_name").alias("is_weekend"), "quarter", "week",
        "_ingested_at", "_source_file")


VIEW_DATE_COLUMNS = ["year", "month_name", "day_name", "is_weekend", "quarter", "week"]
VIEW_PRODUCT_COLUMNS = ["sku", "category_code", "category_name", "brand_code", "brand_name",
                        "color", "size", "rating_count"]
VIEW_CUSTOMER_COLUMNS = ["country", "state"]



def transactions_denorm_sql(fact: str, dates: str, products: str, customers: str) -> str:
    """The reporting view over the named gold tables, as SQL to store.

    The joins are ordered as in :func:`transactions_denorm`.
    """
    attributes = [f"{table}.{column}" for table, columns in (
        ("dates", VIEW_DATE_COLUMNS), ("products", VIEW_PRODUCT_COLUMNS), ("customers", VIEW_CUSTOMER_COLUMNS))
        for column in columns]
    measures = [f"fact.{column}" for column in FACT_COLUMNS]
    return (f"SELECT {', '.join(measures + attributes)}, hour(fact.transaction_ts) AS hour_of_day "
            f"FROM {fact} AS fact INNER JOIN {customers} AS customers USING (customer_id) "
            f"INNER JOIN {products} AS products USING (product_id) "
            f"INNER JOIN {dates} AS dates USING (date_id)")


def transactions_denorm(fact: DataFrame, dates: DataFrame, products: DataFrame,
                        customers: DataFrame) -> DataFrame:
    """Each fact row with its date, product and customer attributes and hour of day.

    Inner joins: facts missing a dimension row drop out and repeated
    dimension keys multiply rows.  Each dimension is broadcast only when its
    size is provably bounded; a larger one meets the fact in a shuffle join,
    where adaptive execution splits the partitions of hot keys (a guest
    account, a best-selling product).  Customers add the fewest columns and dates
    are never shuffled, so this order of joins moves the narrowest rows.
    """
    d = broadcast_if_small(dates.select("date_id", *VIEW_DATE_COLUMNS))
    p = broadcast_if_small(products.select("product_id", *VIEW_PRODUCT_COLUMNS))
    c = broadcast_if_small(customers.select("customer_id", *VIEW_CUSTOMER_COLUMNS))
    joined = (fact.join(c, "customer_id", "inner").join(p, "product_id", "inner")
              .join(d, "date_id", "inner"))
    return joined.select(*FACT_COLUMNS, *VIEW_DATE_COLUMNS, *VIEW_PRODUCT_COLUMNS,
                         *VIEW_CUSTOMER_COLUMNS,
                         F.hour("transaction_ts").alias("hour_of_day"))
