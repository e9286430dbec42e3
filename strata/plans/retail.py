"""The retail layers over one set of landings, built lazily as DataFrames.

:class:`Retail` composes bronze, silver and gold transforms without writing
anything, so a report built from it is a single Spark plan from the landing
scan to the result.  Jobs that must persist layers write through
:func:`warehouse_for`'s layout.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from strata.plans import layers, specs
from strata.session import warehouse_root
from strata.sources.landing import LANDED, file_landing_times, read_landing_table
from strata.sources.tables import Layout

LANDING_NAMES = [e.landing for e in specs.ENTITIES] + [
    "region_map", "fx_rates", "stock_quotes", "order_returns", "partner_order_items"]


class Retail:
    """Lazily built layers of the retail store.

    ``landings`` maps landing names (``order_items``, ``customers``, ...,
    ``region_map``, ``fx_rates``) to DataFrames; :meth:`from_folder` reads
    ``<folder>/<name>.parquet``.  ``at`` fixes the load-time stamp (tests);
    by default it is the query's ``current_timestamp()``.
    """

    def __init__(self, spark: SparkSession, landings: Mapping[str, DataFrame],
                 at: Column | None = None):
        self.spark = spark
        self.landings = landings
        self.at = at

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, at: Column | None = None) -> "Retail":
        return cls(spark, FolderLandings(spark, folder), at)

    def landing(self, name: str) -> DataFrame:
        return self.landings[name]

    # -- bronze ------------------------------------------------------------
    def bronze(self, name: str) -> DataFrame:
        entity = next(e for e in specs.ENTITIES if e.landing == name)
        return layers.bronze(entity, self.landing(name), self.at)

    @cached_property
    def bronze_all(self) -> dict[str, DataFrame]:
        return {e.landing: self.bronze(e.landing) for e in specs.ENTITIES}

    def landing_times(self, name: str) -> DataFrame:
        return file_landing_times(self.landing(name))

    # -- silver ------------------------------------------------------------
    def silver(self, name: str) -> DataFrame:
        b = self.bronze(name)
        if name == "brands":
            return layers.silver_brands(b)
        if name == "category":
            return layers.silver_category(b, self.landing_times(name))
        if name == "products":
            return layers.silver_products(b)
        if name == "customers":
            return layers.silver_customers(b)
        if name == "calendar":
            return layers.silver_calendar(b, self.landing_times(name))
        if name == "order_items":
            return layers.silver_order_items(self._timed_order_items(), processed_at=self.at)
        raise KeyError(name)

    @cached_property
    def silver_all(self) -> dict[str, DataFrame]:
        return {e.landing: self.silver(e.landing) for e in specs.ENTITIES}

    def _timed_order_items(self) -> DataFrame:
        """Bronze order items that keep their landing time, which ranks re-sent lines."""
        entity = specs.ORDER_ITEMS
        return layers.bronze(entity, self.landing("order_items"), self.at, keep=(LANDED,))

    def order_item_survivors(self) -> DataFrame:
        return layers.order_item_survivors(self._timed_order_items()).drop(LANDED)

    # -- gold --------------------------------------------------------------
    @cached_property
    def reporting_rate(self) -> float:
        return layers.reporting_rate(self.landing("fx_rates"))

    def gold_fact(self) -> DataFrame:
        return layers.gold_fact_order_items(self.silver("order_items"), self.landing("fx_rates"),
                                            self.reporting_rate)

    def gold_products(self, keep_match_flag: bool = False) -> DataFrame:
        return layers.gold_dim_products(self.silver("products"), self.silver("brands"),
                                        self.silver("category"), keep_match_flag=keep_match_flag)

    def gold_customers(self) -> DataFrame:
        return layers.gold_dim_customers(self.silver("customers"), self.landing("region_map"))

    def gold_dates(self) -> DataFrame:
        return layers.gold_dim_date(self.silver("calendar"))

    def view(self) -> DataFrame:
        return layers.transactions_denorm(self.gold_fact(), self.gold_dates(),
                                          self.gold_products(), self.gold_customers())


class FolderLandings(Mapping):
    """Landings ``<folder>/<name>.parquet``, each read only when first used.

    Reading a Parquet file resolves its schema, which can cost a Spark job;
    a report touching two landings should not pay for nine.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in LANDING_NAMES:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_landing_table(self.spark, f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def __iter__(self):
        return iter(LANDING_NAMES)

    def __len__(self) -> int:
        return len(LANDING_NAMES)


def warehouse_for(spark: SparkSession, landing_folder: str, purpose: str = "") -> Layout:
    """Layer tables for one landing folder, kept apart from other folders' tables.

    Tables live under the session's warehouse; the database prefix is derived
    from the landing folder so that loads of different inputs never mix.
    """
    absolute = os.path.abspath(landing_folder) if "://" not in landing_folder else landing_folder
    base = re.sub(r"[^a-z0-9]+", "_", os.path.basename(absolute.rstrip("/")).lower()).strip("_")
    digest = hashlib.sha1(absolute.encode()).hexdigest()[:6]
    prefix = f"{base or 'landing'}_{digest}_" + (f"{purpose}_" if purpose else "")
    return Layout(root=f"{warehouse_root(spark)}/strata", prefix=prefix)
