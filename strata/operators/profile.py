"""Data-quality profiling that returns DataFrames instead of printing.

Each profile is a single aggregation per input (partial aggregation on the
map side, one small shuffle), never one scan per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table name, row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"))


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL values and total rows, from one aggregation."""
    columns = list(columns or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)"),
        F.col("_rows").alias("row_count"))


def key_uniqueness(tables: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Whether each table's key is unique, listing every repeated key value.

    ``tables`` maps a table name to (frame, key expression as text).  Output:
    one row per repeated key value; a table without repeats gets one row with
    a NULL key value and 0 occurrences; ``is_unique`` is constant per table.
    """
    parts = []
    for table_name, (df, key) in tables.items():
        dups = (df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1))
        summary = dups.agg(F.count(F.lit(1)).alias("_repeated"))
        listed = dups.select(F.lit(table_name).alias("table_name"), "key_value",
                             "occurrences", F.lit(False).alias("is_unique"))
        clean = summary.where(F.col("_repeated") == 0).select(
            F.lit(table_name).alias("table_name"), F.lit(None).cast("string").alias("key_value"),
            F.lit(0).cast("bigint").alias("occurrences"), F.lit(True).alias("is_unique"))
        parts.append(listed.unionByName(clean))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, columns: Mapping[str, str], **labels: str) -> DataFrame:
    """Rows per exact value (NULL a value) of several text columns, from one scan.

    ``columns`` maps each column to the ``column_name`` it is reported under;
    ``labels`` are added to every row.
    """
    tags = [F.lit(v).alias(k) for k, v in labels.items()]
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(column).alias("value"))
                      for column, name in columns.items()])
    return (df.select(F.explode(pairs).alias("_pair")).groupBy("_pair").agg(F.count(F.lit(1)).alias("rows"))
            .select("_pair.column_name", *tags, "_pair.value", "rows"))


def approx_profile(df: DataFrame, columns: Sequence[str] | None = None,
                   rsd: float = 0.01) -> DataFrame:
    """Per column: approximate distinct non-NULL values (HyperLogLog++) and exact NULLs.

    ``rsd`` is the sketch's relative standard deviation; the sketches merge
    across partitions, so the cost is one pass and a tiny shuffle.
    """
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _d{i}, _n{i}" for i, c in enumerate(columns))
    return wide.select(F.expr(
        f"stack({len(columns)}, {pairs}) as (column_name, approx_distinct, null_count)"))
