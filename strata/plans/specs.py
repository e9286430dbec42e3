"""Entity declarations and cleaning constants of the retail store.

Each landing entity is declared as data -- its columns and types, its key,
and how its bronze table names the two audit columns -- so that one loader
serves all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, I, F32 = T.StringType(), T.IntegerType(), T.FloatType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class Entity:
    """A landed entity and the shape of its bronze table."""

    landing: str              # landing (input) name
    table: str                # bronze table name
    schema: T.StructType      # declared data columns, bound by position
    key: tuple[str, ...]      # declared key (audited, never enforced)
    file_as: str              # bronze name of the source-file column
    time_as: str              # bronze name of the load-time column
    time_first: bool = False  # load time precedes source file in bronze

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def bronze_columns(self) -> list[str]:
        audit = [self.time_as, self.file_as] if self.time_first else [self.file_as, self.time_as]
        return self.columns + audit


BRANDS = Entity("brands", "brz_brands",
                _schema(("brand_code", S), ("brand_name", S), ("category_code", S)),
                ("brand_code",), "_source_file", "ingested_at")
CATEGORY = Entity("category", "brz_category",
                  _schema(("category_code", S), ("category_name", S)),
                  ("category_code",), "_source_file", "_ingested_at", time_first=True)
PRODUCTS = Entity("products", "brz_products",
                  _schema(("product_id", S), ("sku", S), ("category_code", S), ("brand_code", S),
                          ("color", S), ("size", S), ("material", S), ("weight_grams", S),
                          ("length_cm", S), ("width_cm", F32), ("height_cm", F32),
                          ("rating_count", I)),
                  ("product_id",), "file_name", "ingest_timestamp")
CUSTOMERS = Entity("customers", "brz_customers",
                   _schema(("customer_id", S), ("phone", S), ("country_code", S),
                           ("country", S), ("state", S)),
                   ("customer_id",), "file_name", "ingest_timestamp")
CALENDAR = Entity("calendar", "brz_calendar",
                  _schema(("date", S), ("year", I), ("day_name", S), ("quarter", I),
                          ("week_of_year", I)),
                  ("date",), "_source_file", "_ingested_at", time_first=True)
ORDER_ITEMS = Entity("order_items", "brz_order_items",
                     _schema(*[(c, S) for c in (
                         "dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id",
                         "quantity", "unit_price_currency", "unit_price", "discount_pct",
                         "tax_amount", "channel", "coupon_code")]),
                     ("order_id", "item_seq"), "file_name", "ingest_timestamp")

DIMENSIONS = (BRANDS, CATEGORY, PRODUCTS, CUSTOMERS, CALENDAR)
ENTITIES = DIMENSIONS + (ORDER_ITEMS,)

# Spelt-out category names in brand files and their codes (exact match).
CATEGORY_CODE_FIXES = {"GROCERY": "GRCY", "BOOKS": "BKS", "TOYS": "TOY"}
# Misspelt product materials and their corrections (exact match).
MATERIAL_FIXES = {"Coton": "Cotton", "Alumium": "Aluminum", "Ruber": "Rubber"}
# Raw sales-channel codes and their labels (exact match).
CHANNEL_LABELS = {"web": "Website", "app": "Mobile"}
# Quantities written as words (exact match).
NUMBER_WORDS = {"Two": 2}
# Order timestamp layouts, tried in this order.
ORDER_TS_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm")
ORDER_DATE_FORMAT = "yyyy-MM-dd"
CALENDAR_DATE_FORMAT = "dd-MM-yyyy"
# Label for lookups that found nothing.
NOT_AVAILABLE = "Not Available"
OTHER_REGION = "Other"
# Reporting currency of the gold fact.
REPORTING_CURRENCY = "SGD"
