"""Data-quality reports: key audits, NULL and domain profiles, reconciliation.

Quality checks are often printed for a person to read; here each is a
DataFrame that a job can store, diff or alert on.  None of them blocks a load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parse_timestamp
from strata.operators.profile import key_uniqueness, null_counts, table_shape, value_counts
from strata.plans import specs
from strata.plans.layers import ORDER_ITEM_KEY, ORDER_ITEM_REPAIRED, repaired_order_item_columns
from strata.sources.landing import LANDED
from strata.sources.tables import describe_columns


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_key_uniqueness_audit(landings: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw dimension landing: repeated key values (raw text) and whether the key is unique."""
    tables = {}
    for entity in specs.DIMENSIONS:
        (key,) = entity.key
        tables[entity.landing] = (landings[entity.landing], F.col(key).cast("string"))
    return key_uniqueness(tables)


def silver_key_uniqueness_audit(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per silver table: keys repeated after cleaning (e.g. codes equal once upper-cased).

    The order-item key shows as ``order_id|item_seq`` with NULL parts empty.
    """
    composite = F.concat(F.coalesce(F.col("order_id"), F.lit("")), F.lit("|"),
                         F.coalesce(F.col("item_seq").cast("string"), F.lit("")))
    tables = {
        "slv_brands": (silver["brands"], F.col("brand_code")),
        "slv_category": (silver["category"], F.col("category_code")),
        "slv_products": (silver["products"], F.col("product_id")),
        "slv_customers": (silver["customers"], F.col("customer_id")),
        "slv_calendar": (silver["calendar"], F.col("date").cast("string")),
    }
    single = key_uniqueness(tables)
    items = silver["order_items"]
    grouped = items.groupBy(*ORDER_ITEM_KEY).agg(F.count(F.lit(1)).alias("occurrences"))
    dups = grouped.where(F.col("occurrences") > 1)
    shown = F.when(F.col("order_id").isNull() & F.col("item_seq").isNull(),
                   F.lit(None).cast("string")).otherwise(composite)
    listed = dups.select(F.lit("slv_order_items").alias("table_name"), shown.alias("key_value"),
                         "occurrences", F.lit(False).alias("is_unique"))
    clean = (dups.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0)
             .select(F.lit("slv_order_items").alias("table_name"),
                     F.lit(None).cast("string").alias("key_value"),
                     F.lit(0).cast("bigint").alias("occurrences"), F.lit(True).alias("is_unique")))
    return _union([single, listed, clean])


def cleaning_row_counts(bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Rows before and after each silver step that can change the row count."""
    steps = [("customers_drop_null_id", "customers"), ("calendar_dedupe_date", "calendar"),
             ("category_dedupe_code", "category"), ("order_items_dedupe_key", "order_items")]
    parts = []
    for step, entity in steps:
        for stage, frames in (("before", bronze), ("after", silver)):
            parts.append(frames[entity].agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(step).alias("step"), F.lit(stage).alias("stage"), "n"))
    counts = _union(parts)
    out = counts.groupBy("step").agg(
        F.sum(F.when(F.col("stage") == "before", F.col("n"))).alias("rows_before"),
        F.sum(F.when(F.col("stage") == "after", F.col("n"))).alias("rows_after"))
    return out.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


# Coded columns whose domain is reported before and after cleaning.
DOMAIN_COLUMNS = (("brands", "category_code"), ("products", "material"),
                  ("products", "category_code"), ("order_items", "channel"),
                  ("order_items", "unit_price_currency"))


def column_domain_report(bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct values with row counts of each coded column, bronze and silver; every table is read once per stage."""
    columns: dict[str, dict[str, str]] = {}
    for table, column in DOMAIN_COLUMNS:
        columns.setdefault(table, {})[column] = f"{table}.{column}"
    return _union([value_counts(frames[table], named, stage=stage)
                   for stage, frames in (("bronze", bronze), ("silver", silver)) for table, named in columns.items()])


def column_null_counts(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs per column of every bronze table (blank text is not NULL)."""
    return _union([null_counts(bronze[e.landing], e.table) for e in specs.ENTITIES])


def table_shape_report(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of every bronze table."""
    return _union([table_shape(bronze[e.landing], e.table) for e in specs.ENTITIES])


def duplicate_key_report(bronze_items: DataFrame) -> DataFrame:
    """Raw order-item keys held by more than one row, with payload and file spread.

    Keys are counted first, so only the rows of repeated keys are compared in full.
    """
    payload = [c for c in specs.ORDER_ITEMS.columns if c not in ORDER_ITEM_KEY]
    repeated = (bronze_items.groupBy(*[F.col(c).alias(f"_{c}") for c in ORDER_ITEM_KEY])
                .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORDER_ITEM_KEY]
    # NULL-safe payload identity: a struct compares NULL fields as equal.
    return bronze_items.join(repeated, same_key, "left_semi").groupBy(*ORDER_ITEM_KEY).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(F.struct(*[F.col(c) for c in payload])).alias("distinct_payloads"),
        F.count_distinct("file_name").alias("files"))


def fact_reconciliation(bronze_items: DataFrame, silver_items: DataFrame, fact: DataFrame,
                        view: DataFrame) -> DataFrame:
    """One row of order-item counts across the layers; silver = gold = distinct keys."""
    counts = _union([
        bronze_items.agg(F.count(F.lit(1)).alias("n")).select(F.lit("bronze_rows").alias("m"), "n"),
        bronze_items.groupBy(*ORDER_ITEM_KEY).agg(F.lit(1).alias("_k")).agg(
            F.count(F.lit(1)).alias("n")).select(F.lit("distinct_raw_keys").alias("m"), "n"),
        silver_items.agg(F.count(F.lit(1)).alias("n")).select(F.lit("silver_rows").alias("m"), "n"),
        fact.agg(F.count(F.lit(1)).alias("n")).select(F.lit("gold_rows").alias("m"), "n"),
        view.agg(F.count(F.lit(1)).alias("n")).select(F.lit("view_rows").alias("m"), "n"),
    ])
    names = ["bronze_rows", "distinct_raw_keys", "silver_rows", "gold_rows", "view_rows"]
    return counts.agg(*[F.sum(F.when(F.col("m") == n, F.col("n"))).cast("bigint").alias(n)
                        for n in names])


def order_items_parse_failures(survivors: DataFrame) -> DataFrame:
    """Surviving order items whose present raw text repaired to NULL, per column.

    ``survivors`` are the raw rows kept by the silver dedupe; the repairs are
    recomputed beside the raw text, so no join back to bronze is needed.
    """
    repairs = repaired_order_item_columns()
    cols = ORDER_ITEM_REPAIRED
    pairs = ", ".join(f"'{c}', _raw_{c}, _ok_{c}" for c in cols)
    wide = survivors.select(
        "order_id", F.col("item_seq").alias("_raw_item_seq_key"), "file_name",
        *[F.col(c).alias(f"_raw_{c}") for c in cols],
        *[repairs[c].isNotNull().alias(f"_ok_{c}") for c in cols])
    long = wide.select("order_id", F.col("_raw_item_seq_key").alias("item_seq"), "file_name",
                       F.expr(f"stack({len(cols)}, {pairs}) as (column_name, raw_value, ok)"))
    return (long.where(F.col("raw_value").isNotNull() & ~F.col("ok"))
            .select("order_id", "item_seq", "column_name", "raw_value", "file_name"))


def _present(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


def orphan_fact_report(fact: DataFrame, dates: DataFrame, products: DataFrame,
                       customers: DataFrame) -> DataFrame:
    """Fact rows that the reporting view drops, with which dimension misses."""
    flagged = (fact.select("transaction_id", "seq_no", "date_id", "product_id", "customer_id")
               .join(_present(dates, "date_id", "_d"), "date_id", "left")
               .join(_present(products, "product_id", "_p"), "product_id", "left")
               .join(_present(customers, "customer_id", "_c"), "customer_id", "left"))
    out = flagged.select(
        "transaction_id", "seq_no", "date_id", "product_id", "customer_id",
        F.col("_d").isNull().alias("missing_date"), F.col("_p").isNull().alias("missing_product"),
        F.col("_c").isNull().alias("missing_customer"))
    return out.where(F.col("missing_date") | F.col("missing_product") | F.col("missing_customer"))


def dimension_fanout_check(fact: DataFrame, dates: DataFrame, products: DataFrame,
                           customers: DataFrame) -> DataFrame:
    """Dimension keys stored more than once and the view rows they add."""
    parts = []
    for name, dim, key in (("gld_dim_date", dates, "date_id"),
                           ("gld_dim_products", products, "product_id"),
                           ("gld_dim_customers", customers, "customer_id")):
        repeated = (dim.where(F.col(key).isNotNull()).groupBy(key)
                    .agg(F.count(F.lit(1)).alias("dim_rows")).where(F.col("dim_rows") > 1))
        used = fact.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("fact_rows"))
        joined = repeated.join(used, key, "left").fillna(0, subset=["fact_rows"])
        parts.append(joined.select(
            F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key_value"),
            "dim_rows", "fact_rows",
            (F.col("fact_rows") * (F.col("dim_rows") - 1)).alias("extra_view_rows")))
    return _union(parts)


def region_lookup_misses(gold_customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Gold customers whose exact (country, state) is not in the region lookup."""
    missed = gold_customers.join(regions.select("country", "state"), ["country", "state"],
                                 "left_anti")
    return missed.groupBy("country", "state").agg(F.count(F.lit(1)).alias("customers"))


def brand_lookup_misses(products_with_flag: DataFrame, silver_brands: DataFrame) -> DataFrame:
    """Gold products whose brand-category lookup missed, per product brand code.

    ``known_brand`` tells whether the code is a silver brand code (so the
    miss came from the brand's category) or unknown altogether.
    """
    missed = products_with_flag.where(~F.col("_matched"))
    per_code = missed.groupBy("brand_code").agg(F.count(F.lit(1)).alias("products"))
    known = _present(silver_brands, "brand_code", "_known")
    return per_code.join(known, "brand_code", "left").select(
        "brand_code", "products", F.col("_known").isNotNull().alias("known_brand"))


def late_arrival_report(landing_items: DataFrame) -> DataFrame:
    """How late order-item lines land after their order time, per landing month."""
    ts = parse_timestamp("order_ts", specs.ORDER_TS_FORMATS)
    landed = F.col(LANDED).cast("timestamp")
    delay = F.unix_micros(landed) - F.unix_micros(ts)
    rows = landing_items.select(delay.alias("_delay"),
                                F.trunc(F.to_date(F.col(LANDED)), "month").alias("landing_month"))
    rows = rows.where(F.col("_delay").isNotNull())
    day = 86_400 * 1_000_000
    return rows.groupBy("landing_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > 7 * day).alias("late_rows"),
        F.floor(F.max("_delay") / F.lit(day)).cast("bigint").alias("max_delay_days"))


def customers_missing_id(bronze_customers: DataFrame) -> DataFrame:
    """Bronze customer rows without an id (the silver step drops them)."""
    return (bronze_customers.where(F.col("customer_id").isNull())
            .select("phone", "country_code", "country", "state", "file_name"))


def negative_value_check(bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Negative ratings and week numbers before and after cleaning (silver must be 0)."""
    prod_b = bronze["products"].agg(
        F.count_if(F.col("rating_count") < 0).alias("negatives_bronze"),
        F.count_if(F.col("rating_count").isNull()).alias("nulls_bronze"))
    prod_s = silver["products"].agg(F.count_if(F.col("rating_count") < 0).alias("negatives_silver"))
    cal_b = bronze["calendar"].agg(
        F.count_if(F.col("week_of_year") < 0).alias("negatives_bronze"),
        F.count_if(F.col("week_of_year").isNull()).alias("nulls_bronze"))
    cal_s = silver["calendar"].agg(
        F.count_if(F.col("week").startswith("Week-")).alias("negatives_silver"))
    parts = []
    for name, before, after in (("products.rating_count", prod_b, prod_s),
                                ("calendar.week_of_year", cal_b, cal_s)):
        parts.append(before.select(F.lit(name).alias("check_name"), "negatives_bronze",
                                   "nulls_bronze", F.lit(None).cast("bigint").alias("negatives_silver")))
        parts.append(after.select(F.lit(name).alias("check_name"),
                                  F.lit(None).cast("bigint").alias("negatives_bronze"),
                                  F.lit(None).cast("bigint").alias("nulls_bronze"),
                                  "negatives_silver"))
    both = _union(parts)
    return both.groupBy("check_name").agg(*[F.max(c).alias(c) for c in
                                             ("negatives_bronze", "nulls_bronze", "negatives_silver")])


def gold_schema_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Name, position and Spark SQL type of each column of each gold table."""
    rows = [(name, pos, col, dtype) for name, df in tables.items()
            for pos, col, dtype in describe_columns(df)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def landing_file_audit(landing_items: DataFrame, survivors: DataFrame) -> DataFrame:
    """One row per landed order-item file: lines, keys, parse gaps and how many lines won.

    ``lines_surviving`` counts the file's lines kept by the silver dedupe, so
    a file whose lines were all superseded by later files shows 0.
    """
    ts = parse_timestamp("order_ts", specs.ORDER_TS_FORMATS)
    per_file = landing_items.groupBy("file_name", LANDED).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct(*[F.col(k) for k in ORDER_ITEM_KEY])).alias("distinct_keys"),
        F.count_if(F.col("order_ts").isNotNull() & ts.isNull()).alias("unparsed_order_ts"))
    kept = survivors.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_surviving"))
    return (per_file.join(kept, "file_name", "left").fillna(0, subset=["lines_surviving"])
            .select("file_name", F.col(LANDED).alias("landed_at"), "lines", "distinct_keys",
                    "unparsed_order_ts", "lines_surviving"))
