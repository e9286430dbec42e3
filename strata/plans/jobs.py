"""Runnable jobs: each takes a Spark session and a landing folder.

A landing folder holds one Parquet landing per entity
(``order_items.parquet``, ``customers.parquet``, ..., ``region_map.parquet``,
``fx_rates.parquet``, ``stock_quotes.parquet``).  Report jobs return a lazy
DataFrame computed straight from the landings; layer jobs also write their
tables (under the session's warehouse, see :func:`warehouse_for`) and return
the stored table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import changed_keys
from strata.operators.profile import approx_profile
from strata.plans import behaviour, incremental, layers, quality, reports, returns, specs
from strata.plans.retail import Retail, warehouse_for
from strata.session import pin_utc
from strata.sources.inference import apply_types, infer_text_types, read_csv_inferred, read_csv_text
from strata.sources.landing import (
    RAW_LINE, file_landing_times, read_landing_csv, read_landing_lines, with_landing_log,
)
from strata.sources.snapshots import SnapshotTable
from strata.sources.tables import (
    Layout, create_external_table, overwrite_table, publish_view, sql_over_views, table_details,
)


def _retail(spark: SparkSession, landing_dir: str) -> Retail:
    pin_utc(spark)
    return Retail.from_folder(spark, landing_dir)


# ------------------------------------------------------------ layer loads


def _write(spark: SparkSession, landing_dir: str, df: DataFrame, layer: str, table: str,
           evolve: bool = True) -> DataFrame:
    layout = warehouse_for(spark, landing_dir)
    return spark.table(overwrite_table(df, layout, layer, table, evolve=evolve))


def _bronze_job(entity: specs.Entity):
    def job(spark: SparkSession, landing_dir: str) -> DataFrame:
        r = _retail(spark, landing_dir)
        return _write(spark, landing_dir, r.bronze(entity.landing), "bronze", entity.table)
    job.__name__ = f"bronze_{entity.landing}"
    job.__doc__ = (f"Land raw {entity.landing} lines as {entity.table}: values as landed, "
                   "plus source file and load time; full refresh.")
    return job


bronze_brands = _bronze_job(specs.BRANDS)
bronze_category = _bronze_job(specs.CATEGORY)
bronze_products = _bronze_job(specs.PRODUCTS)
bronze_customers = _bronze_job(specs.CUSTOMERS)
bronze_calendar = _bronze_job(specs.CALENDAR)
bronze_order_items = _bronze_job(specs.ORDER_ITEMS)


def _silver_job(name: str, table: str):
    def job(spark: SparkSession, landing_dir: str) -> DataFrame:
        r = _retail(spark, landing_dir)
        return _write(spark, landing_dir, r.silver(name), "silver", table)
    job.__name__ = f"silver_{name}"
    job.__doc__ = f"Clean bronze {name} into {table} (full refresh)."
    return job


silver_brands = _silver_job("brands", "slv_brands")
silver_category = _silver_job("category", "slv_category")
silver_products = _silver_job("products", "slv_products")
silver_customers = _silver_job("customers", "slv_customers")
silver_calendar = _silver_job("calendar", "slv_calendar")
silver_order_items = _silver_job("order_items", "slv_order_items")


def gold_fact_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and store the gold order-item fact (full refresh)."""
    r = _retail(spark, landing_dir)
    return _write(spark, landing_dir, r.gold_fact(), "gold", "gld_fact_order_items")


def gold_dim_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and store the gold product dimension (replaced as a whole)."""
    r = _retail(spark, landing_dir)
    return _write(spark, landing_dir, r.gold_products(), "gold", "gld_dim_products", evolve=False)


def gold_dim_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and store the gold customer dimension (full refresh)."""
    r = _retail(spark, landing_dir)
    return _write(spark, landing_dir, r.gold_customers(), "gold", "gld_dim_customers")


def gold_dim_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and store the gold date dimension (full refresh)."""
    r = _retail(spark, landing_dir)
    return _write(spark, landing_dir, r.gold_dates(), "gold", "gld_dim_date")


GOLD_TABLES = {"fact": "gld_fact_order_items", "dates": "gld_dim_date",
               "products": "gld_dim_products", "customers": "gld_dim_customers"}
VIEW_NAME = "fact_transactions_denorm"


def publish_reporting_view(spark: SparkSession, layout: Layout) -> str:
    """Store the reporting view over the current gold tables."""
    names = {k: layout.name("gold", t) for k, t in GOLD_TABLES.items()}
    return publish_view(spark, layout.name("gold", VIEW_NAME),
                        layers.transactions_denorm_sql(**names))


def _refresh_gold(landings: Retail, layout: Layout) -> None:
    """Write the gold tables side by side, straight from the landings."""
    layout.ensure(landings.spark)
    gold = {"fact": landings.gold_fact(), "dates": landings.gold_dates(), "products": landings.gold_products(),
            "customers": landings.gold_customers()}
    _write_all([lambda k=k, df=df: overwrite_table(df, layout, "gold", GOLD_TABLES[k])
                for k, df in gold.items()], parallel=len(gold))


def transactions_denorm(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refresh the gold tables, publish the reporting view and return its rows."""
    layout = warehouse_for(spark, landing_dir)
    _refresh_gold(_retail(spark, landing_dir), layout)
    return spark.table(publish_reporting_view(spark, layout))


def gold_table_details(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refresh the gold tables, then store and report their sizes and column statistics."""
    layout = warehouse_for(spark, landing_dir)
    _refresh_gold(_retail(spark, landing_dir), layout)
    return table_details(spark, [layout.name("gold", table) for table in GOLD_TABLES.values()])


def latest_fact_changes(spark: SparkSession, layout: Layout) -> DataFrame:
    """Order lines that the latest refresh of the stored gold fact added, changed or removed.

    Both states come from the table's commit log, so this also works after a restart.
    """
    table = GOLD_TABLES["fact"]
    before, after = SnapshotTable(spark, layout.name("gold", table), layout.location("gold", table)).last_two()
    return changed_keys(before, after, ["transaction_id", "seq_no"], "net_amount_sgd").withColumnsRenamed(
        {"amount_before": "net_sgd_before", "amount_after": "net_sgd_after"})


# ------------------------------------------------------------ pipelines


class RowCountMismatch(RuntimeError):
    """The gold fact does not hold one row per distinct raw order-item key."""


def order_items_to_gold(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing to bronze, silver and gold order-item tables, then a row-count check."""
    r = _retail(spark, landing_dir)
    layout = warehouse_for(spark, landing_dir)
    # Stored, the log of landed files is known to be small, so no line is shuffled to meet it.
    log = overwrite_table(r.landing_times("order_items"), layout, "bronze", "brz_order_items_landing_log")
    brz = overwrite_table(r.bronze("order_items"), layout, "bronze", "brz_order_items")
    slv = overwrite_table(layers.silver_order_items(spark.table(brz), spark.table(log)),
                          layout, "silver", "slv_order_items")
    gld = overwrite_table(layers.gold_fact_order_items(spark.table(slv), r.landing("fx_rates"),
                                                       r.reporting_rate),
                          layout, "gold", "gld_fact_order_items")
    gold_rows = spark.table(gld).count()
    keys = spark.table(brz).groupBy(*layers.ORDER_ITEM_KEY).agg(F.lit(1).alias("_k")).count()
    if gold_rows != keys:
        raise RowCountMismatch(f"gold has {gold_rows} rows for {keys} distinct raw keys")
    return spark.table(gld)


def _write_all(writes: list[Callable[[], str]], parallel: int) -> list[str]:
    """Run independent table writes; several at a time when ``parallel`` > 1.

    Spark schedules jobs submitted from different driver threads
    concurrently, so small writes overlap their planning and commit work.
    After a failure no further write starts, and the failure is raised once the
    running ones finish.
    """
    if parallel <= 1:
        return [w() for w in writes]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(w) for w in writes]
        wait(futures, return_when=FIRST_EXCEPTION)
        for future in futures:
            future.cancel()
        failed = [f for f in futures if not f.cancelled() and f.exception()]
        return [f.result() for f in failed or futures]


def refresh_star_schema(spark: SparkSession, landings: Retail, layout: Layout,
                        parallel: int = 4) -> str:
    """Refresh every layer in dependency order and publish the reporting view.

    Each step reads only tables written by earlier steps; the tables of one
    layer are written side by side, and a failure in a layer stops the later
    layers.  Returns the view's name.
    """
    layout.ensure(spark)
    ranked = ("category", "calendar", "order_items")
    log = reduce(DataFrame.unionByName, [
        file_landing_times(landings.landing(n)).withColumn("landing", F.lit(n)) for n in ranked])
    _write_all([lambda: overwrite_table(log, layout, "bronze", "brz_landing_log"),
                *[lambda e=e: overwrite_table(landings.bronze(e.landing), layout, "bronze", e.table)
                  for e in specs.ENTITIES]], parallel)
    b = {e.landing: spark.table(layout.name("bronze", e.table)) for e in specs.ENTITIES}
    log = spark.table(layout.name("bronze", "brz_landing_log"))
    times = {n: log.where(F.col("landing") == n).drop("landing") for n in ranked}
    silver = {
        "brands": layers.silver_brands(b["brands"]),
        "category": layers.silver_category(b["category"], times["category"]),
        "products": layers.silver_products(b["products"]),
        "customers": layers.silver_customers(b["customers"]),
        "calendar": layers.silver_calendar(b["calendar"], times["calendar"]),
        "order_items": layers.silver_order_items(b["order_items"], times["order_items"]),
    }
    _write_all([lambda n=n, df=df: overwrite_table(df, layout, "silver", f"slv_{n}")
                for n, df in silver.items()], parallel)
    s = {n: spark.table(layout.name("silver", f"slv_{n}")) for n in silver}
    gold = {
        "dates": layers.gold_dim_date(s["calendar"]),
        "products": layers.gold_dim_products(s["products"], s["brands"], s["category"]),
        "customers": layers.gold_dim_customers(s["customers"], landings.landing("region_map")),
        "fact": layers.gold_fact_order_items(s["order_items"], landings.landing("fx_rates"),
                                             landings.reporting_rate),
    }
    _write_all([lambda k=k, df=df: overwrite_table(df, layout, "gold", GOLD_TABLES[k])
                for k, df in gold.items()], parallel)
    return publish_reporting_view(spark, layout)


def star_schema_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refresh all layers from all landings and return the reporting view's rows."""
    r = _retail(spark, landing_dir)
    return spark.table(refresh_star_schema(spark, r, warehouse_for(spark, landing_dir)))


# ------------------------------------------------------------ inferred landings


def stock_quotes_bronze(landing: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Untyped stock-quote lines with inferred column types, load time, file and row id.

    ``types`` fixes the column types (e.g. for a stream); by default they are
    inferred from all rows.  ``_bronze_id`` is a random UUID per row.
    """
    data = [c for c in landing.columns if c != "file_name"]
    types = types or infer_text_types(landing, data)
    return landing.select(*apply_types(landing, types), F.current_timestamp().alias("_ingested_at"),
                          F.col("file_name").alias("_source_file"),
                          F.expr("uuid()").alias("_bronze_id"))


def bronze_stock_quotes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Create this run's external stock-quote table at a fresh location and return it.

    Creating a table that already exists is an error, so every run creates a
    new table (named and located by a run token) outside the landing folder.
    """
    return land_stock_quotes(_retail(spark, landing_dir).landing("stock_quotes"), landing_dir,
                             warehouse_for(spark, landing_dir))


def land_stock_quotes(landing: DataFrame, source: str, layout: Layout) -> DataFrame:
    """Store stock quotes that landed in the folder ``source`` as a new external table."""
    spark = landing.sparkSession
    layout.ensure(spark)
    token = uuid.uuid4().hex[:10]
    name = layout.name("bronze", f"company_stocks_{token}")
    location = f"{layout.root}/external/company_stocks_{token}"
    create_external_table(stock_quotes_bronze(landing), name, location, source=source)
    return spark.table(name)


def stock_quotes_from_csv(spark: SparkSession, folder: str, log: DataFrame) -> DataFrame:
    """Typed stock quotes from a folder of CSV files, whatever columns their headers name.

    ``log`` names the file that each subfolder stands for; it becomes ``_source_file``.
    """
    return with_landing_log(read_csv_inferred(spark, folder, root=folder), log).withColumnRenamed(
        "file_name", "_source_file")


def _stored_log(log: DataFrame, layout: Layout, table: str) -> DataFrame:
    """The landing log of a table's CSV folders, stored.

    It is then computed once and known to be small, so no line is shuffled to meet it.
    """
    return log.sparkSession.table(overwrite_table(log, layout, "bronze", f"{table}_folder_log", evolve=False))


def land_order_items_csv(spark: SparkSession, folder: str, log: DataFrame, layout: Layout) -> DataFrame:
    """Land order-item CSV files; malformed lines go to a table of their own and don't stop the load.

    Good lines become ``brz_order_items``, malformed ones ``brz_order_items_malformed``
    with their file, full text and, if it can be read, order id.  Returns all lines: the data columns (NULL for
    a malformed line), ``file_name`` and ``raw_line`` (NULL for a good one).
    """
    pin_utc(spark)
    schema = specs.ORDER_ITEMS.schema
    lines = with_landing_log(read_landing_lines(spark, folder, schema, root=folder),
                             _stored_log(log, layout, specs.ORDER_ITEMS.table))
    bronze = overwrite_table(layers.bronze(specs.ORDER_ITEMS, lines.where(F.col(RAW_LINE).isNull())),
                             layout, "bronze", specs.ORDER_ITEMS.table)
    malformed = overwrite_table(
        lines.where(F.col(RAW_LINE).isNotNull()).select("file_name", RAW_LINE, "order_id", F.current_timestamp().alias("ingested_at")),
        layout, "bronze", f"{specs.ORDER_ITEMS.table}_malformed")
    return (spark.table(bronze).select(*schema.fieldNames(), "file_name")
            .unionByName(spark.table(malformed).select("file_name", RAW_LINE), allowMissingColumns=True))


def stock_monthly_prices(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Land a folder of headered stock-quote CSV files and report monthly prices per ticker."""
    pin_utc(spark)
    return reports.monthly_prices(land_stock_quotes(read_csv_text(spark, folder, root=folder), folder, layout))


def star_schema_from_csv(spark: SparkSession, folders: dict[str, str], logs: dict[str, DataFrame],
                         lookups: dict[str, DataFrame], layout: Layout) -> DataFrame:
    """Refresh all layers from folders of headered CSV files and return the reporting view's rows.

    ``folders`` names the folder of each landing, ``logs`` its landing log (see
    :func:`~strata.sources.landing.with_landing_log`), and ``lookups`` holds
    ``region_map`` and ``fx_rates``.
    """
    pin_utc(spark)
    landings = {e.landing: with_landing_log(
        read_landing_csv(spark, folders[e.landing], e.schema, root=folders[e.landing], multi_line=True),
        _stored_log(logs[e.landing], layout, e.table)) for e in specs.ENTITIES}
    return spark.table(refresh_star_schema(spark, Retail(spark, landings | lookups), layout))


# ------------------------------------------------------------ incremental loads


def incremental_load(spark: SparkSession, landing_dir: str,
                     spec: incremental.IncrementalSpec) -> incremental.IncrementalLoad:
    """The incremental load of ``spec`` for one landing folder's warehouse."""
    layout = warehouse_for(spark, landing_dir, purpose="incremental")
    layout.ensure(spark)
    return incremental.IncrementalLoad(spark, spec, layout.name("bronze", spec.table),
                                       layout.location("bronze", spec.table))


def _incremental_job(spec: incremental.IncrementalSpec):
    def job(spark: SparkSession, landing_dir: str) -> DataFrame:
        r = _retail(spark, landing_dir)
        load = incremental_load(spark, landing_dir, spec)
        load.run(r.landing(spec.entity.landing))
        return load.table()
    job.__name__ = f"incremental_{spec.entity.landing}"
    job.__doc__ = (f"Apply every unapplied {spec.entity.landing} landing file to {spec.table} "
                   f"({spec.mode.replace('_', '-')} on {', '.join(spec.key)}); returns the table.")
    return job


incremental_brands = _incremental_job(incremental.BRANDS)
incremental_products = _incremental_job(incremental.PRODUCTS)
incremental_customers = _incremental_job(incremental.CUSTOMERS)
incremental_calendar = _incremental_job(incremental.CALENDAR)


def merge_change_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Brand rows after the last landed file, labelled inserted, updated or untouched."""
    r = _retail(spark, landing_dir)
    return incremental.change_audit(incremental.BRANDS, r.landing("brands"), ["brand_name"])


# ------------------------------------------------------------ sales reports


def net_sales_sgd_by_channel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Net SGD sales and line counts per sales channel."""
    return reports.net_sales_sgd_by_channel(_retail(spark, landing_dir).gold_fact())


def daily_net_sales_sgd(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily lines, distinct orders, net SGD sales and gross amount."""
    return reports.daily_net_sales_sgd(_retail(spark, landing_dir).gold_fact())


def monthly_sales_by_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly net SGD sales per customer region."""
    r = _retail(spark, landing_dir)
    return reports.monthly_sales_by_region(r.gold_fact(), r.gold_customers())


def sales_by_brand_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Net SGD sales and units per category and brand name."""
    return reports.sales_by_brand_category(_retail(spark, landing_dir).view())


def coupon_usage_by_channel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Coupon lines, orders and discount per channel and coupon code."""
    return reports.coupon_usage_by_channel(_retail(spark, landing_dir).gold_fact())


def weekend_weekday_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weekend against weekday net SGD sales per year."""
    return reports.weekend_weekday_sales(_retail(spark, landing_dir).view())


def hourly_sales_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines and net SGD sales by hour of day and channel."""
    return reports.hourly_sales_profile(_retail(spark, landing_dir).view())


def top_products_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten best-selling products (net SGD) of each month."""
    return reports.top_products_by_month(_retail(spark, landing_dir).view())


def currency_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines and amounts per raw currency text, flagging currencies without a rate."""
    r = _retail(spark, landing_dir)
    return reports.currency_mix(r.gold_fact(), r.landing("fx_rates"))


def customer_spend_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-customer orders, lines, net SGD spend and first and last order date."""
    return reports.customer_spend_summary(_retail(spark, landing_dir).gold_fact())


def order_level_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order-level line count, units, gross, discount and net SGD."""
    return reports.order_level_totals(_retail(spark, landing_dir).gold_fact())


def quarterly_sales_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Net SGD sales per quarter label and customer country."""
    return reports.quarterly_sales_by_country(_retail(spark, landing_dir).view())


def discount_depth_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order lines per 10-point discount band."""
    return reports.discount_depth_distribution(_retail(spark, landing_dir).gold_fact())


def net_amount_inr(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each fact line's net amount in whole Indian rupees."""
    r = _retail(spark, landing_dir)
    return reports.net_amount_inr(r.gold_fact(), r.landing("fx_rates"))


def fact_preview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Five gold fact rows in a stable order."""
    return reports.fact_preview(_retail(spark, landing_dir).gold_fact(), 5)


def approx_distinct_customers_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct customers and orders per day."""
    return reports.approx_distinct_customers_daily(_retail(spark, landing_dir).gold_fact())


def approx_net_amount_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate net-amount quantiles per normalized currency."""
    return reports.approx_net_amount_quantiles(_retail(spark, landing_dir).gold_fact())


def approx_column_cardinality(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct values and exact NULLs of each bronze order-item column."""
    return approx_profile(_retail(spark, landing_dir).bronze("order_items"))


# ------------------------------------------------------------ quality reports


def raw_key_uniqueness_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whether each raw dimension landing's key is unique, listing repeated keys."""
    return quality.raw_key_uniqueness_audit(_retail(spark, landing_dir).landings)


def silver_key_uniqueness_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whether each silver table's key is unique after cleaning."""
    return quality.silver_key_uniqueness_audit(_retail(spark, landing_dir).silver_all)


def cleaning_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows before and after each row-removing silver step."""
    r = _retail(spark, landing_dir)
    return quality.cleaning_row_counts(r.bronze_all, r.silver_all)


def column_domain_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Coded columns' values before and after cleaning."""
    r = _retail(spark, landing_dir)
    return quality.column_domain_report(r.bronze_all, r.silver_all)


def column_null_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """NULL counts of every bronze column."""
    return quality.column_null_counts(_retail(spark, landing_dir).bronze_all)


def table_shape_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row and column counts of every bronze table."""
    return quality.table_shape_report(_retail(spark, landing_dir).bronze_all)


def duplicate_key_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Repeated raw order-item keys in bronze."""
    return quality.duplicate_key_report(_retail(spark, landing_dir).bronze("order_items"))


def fact_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order-item row counts across bronze, silver, gold and the view."""
    r = _retail(spark, landing_dir)
    return quality.fact_reconciliation(r.bronze("order_items"), r.silver("order_items"),
                                       r.gold_fact(), r.view())


def order_items_parse_failures(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Surviving order items whose present raw value failed to parse."""
    return quality.order_items_parse_failures(_retail(spark, landing_dir).order_item_survivors())


def orphan_fact_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fact rows the reporting view drops, with the missing dimensions."""
    r = _retail(spark, landing_dir)
    return quality.orphan_fact_report(r.gold_fact(), r.gold_dates(), r.gold_products(),
                                      r.gold_customers())


def dimension_fanout_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Repeated gold dimension keys and the view rows they add."""
    r = _retail(spark, landing_dir)
    return quality.dimension_fanout_check(r.gold_fact(), r.gold_dates(), r.gold_products(),
                                          r.gold_customers())


def region_lookup_misses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Gold customers that missed the region lookup, by raw country and state."""
    r = _retail(spark, landing_dir)
    return quality.region_lookup_misses(r.gold_customers(), r.landing("region_map"))


def brand_lookup_misses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Gold products that missed the brand-category lookup, by brand code."""
    r = _retail(spark, landing_dir)
    return quality.brand_lookup_misses(r.gold_products(keep_match_flag=True), r.silver("brands"))


def late_arrival_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order-item landing delays per landing month."""
    return quality.late_arrival_report(_retail(spark, landing_dir).landing("order_items"))


def customers_missing_id(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze customer rows without an id."""
    return quality.customers_missing_id(_retail(spark, landing_dir).bronze("customers"))


def negative_value_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Negative ratings and weeks before and after cleaning."""
    r = _retail(spark, landing_dir)
    names = ("products", "calendar")
    return quality.negative_value_check({n: r.bronze(n) for n in names}, {n: r.silver(n) for n in names})


def gold_schema_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Columns, positions and types of the gold tables and the reporting view."""
    r = _retail(spark, landing_dir)
    tables = {"gld_dim_products": r.gold_products(), "gld_dim_customers": r.gold_customers(),
              "gld_dim_date": r.gold_dates(), "gld_fact_order_items": r.gold_fact(),
              VIEW_NAME: r.view()}
    return quality.gold_schema_report(spark, tables)


def landing_file_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed order-item file: lines, keys, unparsed times and surviving lines."""
    r = _retail(spark, landing_dir)
    return quality.landing_file_audit(r.landing("order_items"), r.order_item_survivors())


def monthly_channel_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly net SGD per sales channel and its share of the month."""
    return reports.monthly_channel_mix(_retail(spark, landing_dir).gold_fact())


# ------------------------------------------------------------ returns and behaviour


def net_sales_after_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly net SGD after refunds; returns without an order line go to gld_returns_without_line.

    Refreshes the gold fact, which is read three times.
    """
    r = _retail(spark, landing_dir)
    fact = gold_fact_order_items(spark, landing_dir)
    current = returns.current_returns(r.landing("order_returns"), r.landing("fx_rates"), r.reporting_rate)
    _write(spark, landing_dir, returns.returns_without_line(fact, current), "gold", "gld_returns_without_line")
    return returns.net_sales_after_returns(fact, current)


def product_return_candidates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Own and partner order lines with a negative net amount or more tax than gross amount."""
    r = _retail(spark, landing_dir)
    partners = Retail(spark, {"order_items": r.landing("partner_order_items"), "fx_rates": r.landing("fx_rates")})
    return returns.return_candidates({"order_items": r.gold_fact(), "partner_order_items": partners.gold_fact()})


def customer_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every version of each customer with its period of validity."""
    return behaviour.customer_history(_retail(spark, landing_dir).landing("customers"))


def refunds_above_paid(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order lines for which more money was given back than was paid."""
    r = _retail(spark, landing_dir)
    rates = r.landing("fx_rates")
    return returns.refunds_above_paid(r.gold_fact(), returns.latest_returns(r.landing("order_returns"), rates), rates,
                                      r.reporting_rate)


def monthly_sales_as_reported(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each month's net SGD as it was known at the end of every later month."""
    r = _retail(spark, landing_dir)
    versions = layers.order_item_versions(r.landing("order_items"))
    return reports.monthly_sales_as_reported(layers.gold_fact_order_items(
        versions, r.landing("fx_rates"), r.reporting_rate, keep=["known_from", "known_until"]))


def order_lines_with_customer_version(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every order line with its customer's details at the time of the order."""
    r = _retail(spark, landing_dir)
    return behaviour.lines_with_customer_version(r.gold_fact(), behaviour.customer_history(r.landing("customers")))


def customer_rfm_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Score customers by recency, frequency and money; their activity is stored as gld_customer_activity."""
    activity = behaviour.customer_activity(_retail(spark, landing_dir).gold_fact())
    return behaviour.rfm_scores(_write(spark, landing_dir, activity, "gold", "gld_customer_activity"))


def customer_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months."""
    return behaviour.customer_cohort_retention(_retail(spark, landing_dir).gold_fact())


def products_bought_together(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Products that share an order, and how much more often than by chance."""
    return behaviour.products_bought_together(_retail(spark, landing_dir).gold_fact())


BRAND_PRODUCT_COUNTS = """
SELECT b.brand_name, b.brand_code, c.category_name, c.category_code, coalesce(p.products, 0) AS products
FROM (SELECT DISTINCT brand_name, brand_code, category_code FROM v_brands) AS b
INNER JOIN (SELECT DISTINCT category_name, category_code FROM v_category) AS c ON c.category_code = b.category_code
LEFT JOIN (SELECT brand_code, count(*) AS products FROM v_products GROUP BY brand_code) AS p
ON p.brand_code = b.brand_code
"""


def sql_over_named_tables(spark: SparkSession, landing_dir: str, query: str = BRAND_PRODUCT_COUNTS) -> DataFrame:
    """Run a SQL text over the silver tables, named v_brands, v_category and so on.

    By default: brands with their categories and product counts.
    """
    silver = _retail(spark, landing_dir).silver_all
    return sql_over_views(spark, query, **{f"v_{name}": df for name, df in silver.items()})
