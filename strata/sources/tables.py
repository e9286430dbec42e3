"""Layer tables: naming, full refresh with schema evolution, views, external tables.

Tables are Parquet snapshots registered in the session catalog, one database
per layer (``bronze``, ``silver``, ``gold``) behind an optional prefix.  Every
write -- full refresh or keyed merge -- commits a new snapshot through
:mod:`strata.sources.snapshots`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources.snapshots import SnapshotTable

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Layout:
    """Where layer tables live: a storage root and a database-name prefix."""

    root: str
    prefix: str = ""

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        """Two-part table name, ``<prefix><layer>.<table>``."""
        return f"{self.database(layer)}.{table}"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.database(layer)}/{table}"

    def ensure(self, spark: SparkSession) -> None:
        """Create the layer databases when missing."""
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")


def existing_schema(spark: SparkSession, name: str, location: str | None = None) -> StructType | None:
    """Schema of the latest snapshot at ``location``, else of the registered table."""
    found = None if location is None else SnapshotTable(spark, name, location).schema()
    if found is None and spark.catalog.tableExists(name):
        return spark.table(name).schema
    return found


def evolve_schema(df: DataFrame, existing: StructType | None) -> DataFrame:
    """Align a load with an existing table's columns.

    Columns the table has but the load lacks are kept as NULL (existing
    columns first, in table order, then new ones).  A column whose type
    changed is rejected rather than silently rewritten.
    """
    if existing is None:
        return df
    new_types = {f.name: f.dataType for f in df.schema.fields}
    changed = [f.name for f in existing.fields
               if f.name in new_types and new_types[f.name] != f.dataType]
    if changed:
        raise ValueError(f"column types changed for {changed}; refusing to overwrite")
    empty = df.sparkSession.createDataFrame([], existing)
    return empty.unionByName(df, allowMissingColumns=True)


def overwrite_table(df: DataFrame, layout: Layout, layer: str, table: str, *,
                    evolve: bool = True, partition_by: list[str] | None = None) -> str:
    """Full refresh of a layer table; creates it when missing.

    The new rows go to a fresh snapshot folder that is then committed and
    registered (see :class:`~strata.sources.snapshots.SnapshotTable`), so
    the refresh never deletes files and readers of the previous state are
    never broken mid-write.  With ``evolve`` the previous table's extra
    columns survive as NULL.  Returns the table's name.
    """
    spark = df.sparkSession
    layout.ensure(spark)
    name = layout.name(layer, table)
    store = SnapshotTable(spark, name, layout.location(layer, table), partition_by)
    if evolve:
        df = evolve_schema(df, existing_schema(spark, name, store.location))
    store.commit(df)
    return name


def create_external_table(df: DataFrame, name: str, location: str, *,
                          source: str | None = None) -> str:
    """Create a table stored at ``location``; an existing table is an error.

    ``location`` must lie outside ``source`` so that later reads of the source
    never pick up the table's own files.
    """
    spark = df.sparkSession
    if source is not None:
        src = source.rstrip("/") + "/"
        if (location.rstrip("/") + "/").startswith(src):
            raise ValueError(f"table location {location} lies inside its source {source}")
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} already exists")
    db = name.split(".")[0] if "." in name else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    df.write.mode("errorifexists").option("path", location).saveAsTable(name)
    return name


def publish_view(spark: SparkSession, name: str, query: str) -> str:
    """Store ``query`` as a view over catalog tables (re-evaluated on each read)."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return name


def describe_columns(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, name, Spark SQL type) for each column, positions from 1."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with each DataFrame exposed as a temporary view of its keyword name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def replace_table_as(spark: SparkSession, layout: Layout, layer: str, table: str, query: str,
                     **frames: DataFrame) -> str:
    """Replace a layer table, schema included, with the result of a SQL query."""
    return overwrite_table(sql_over_views(spark, query, **frames), layout, layer, table,
                           evolve=False)


DETAILS = ("table_name string, column_name string, data_type string, row_count bigint, null_count bigint,"
           " distinct_values bigint, min_value double, max_value double, location string, size_bytes bigint")
NUMBERS = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


def table_details(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Location, size and column statistics of stored tables, one row per table and column.

    ``ANALYZE TABLE`` computes the statistics with one scan per table and keeps them
    in the catalog, where the planner finds them for later joins.  Pointing a table
    at a new snapshot drops them.  Distinct values are estimates, about 2% off.
    """
    accuracy = "spark.sql.statistics.ndv.maxError"
    before = spark.conf.get(accuracy)
    found = []
    for name in names:
        spark.conf.set(accuracy, "0.025")
        try:
            spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
        finally:
            spark.conf.set(accuracy, before)
        table = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        size, rows = (int(part.split()[0]) for part in table["Statistics"].split(", "))
        for field in spark.table(name).schema.fields:
            column = {r["info_name"]: r["info_value"] for r in spark.sql(
                f"DESCRIBE TABLE EXTENDED {name} `{field.name}`").collect()}
            known = {k: None if column.get(k) in (None, "NULL") else column[k]
                     for k in ("num_nulls", "distinct_count", "min", "max")}
            kind = field.dataType.simpleString()
            limits = [float(known[k]) if known[k] is not None and kind.startswith(NUMBERS) else None for k in ("min", "max")]
            found.append((name.split(".")[-1], field.name, kind, rows, int(known["num_nulls"] or 0),
                          int(known["distinct_count"] or 0), *limits, table["Location"], size))
    return spark.createDataFrame(found, DETAILS)
