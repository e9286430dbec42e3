"""Column types inferred from text values, as one distributed aggregation.

Each text column gets the narrowest type that every non-NULL value parses as,
trying ``int``, then ``bigint``, then ``double``, then ``date``
(``yyyy-MM-dd``), else ``string``.  One pass computes, per column and type,
whether every value fits (a ``bool_and``); only that row of flags reaches the
driver.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.landing import CSV_DIALECT, source_file
from strata.sources.lookups import broadcast_if_small

# Candidate types, narrowest first.
TYPE_LADDER = ("int", "bigint", "double", "date")
DATE_FORMAT = "yyyy-MM-dd"


def parse_as(c: Column, dtype: str, date_format: str = DATE_FORMAT) -> Column:
    """Text to ``dtype``; NULL when the text does not fit."""
    if dtype == "date":
        return F.try_to_date(c, date_format)
    if dtype == "string":
        return c
    return c.try_cast(dtype)


def infer_text_types(df: DataFrame, columns: Sequence[str] | None = None,
                     date_format: str = DATE_FORMAT) -> dict[str, str]:
    """The narrowest fitting type of each text column (all-NULL columns get ``int``)."""
    columns = list(columns or df.columns)
    flags = []
    for i, name in enumerate(columns):
        c = F.col(name)
        for t in TYPE_LADDER:
            fits = c.isNull() | parse_as(c, t, date_format).isNotNull()
            flags.append(F.coalesce(F.bool_and(fits), F.lit(True)).alias(f"_{i}_{t}"))
    row = df.agg(*flags).collect()[0]
    return {name: next((t for t in TYPE_LADDER if row[f"_{i}_{t}"]), "string")
            for i, name in enumerate(columns)}


def apply_types(df: DataFrame, types: dict[str, str], date_format: str = DATE_FORMAT) -> list[Column]:
    """Columns converted to their inferred types, in ``types`` order."""
    return [parse_as(F.col(n), t, date_format).alias(n) for n, t in types.items()]


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every text file of a folder: ``_path`` and ``header``."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("_path"),
                                         F.col("_metadata.file_block_start").alias("_start"),
                                         F.monotonically_increasing_id().alias("_line"))
    return lines.where("_start = 0").groupBy("_path").agg(F.min_by("value", "_line").alias("header"))


def read_csv_text(spark: SparkSession, path: str, *, root: str | None = None, sep: str = ",") -> DataFrame:
    """A folder of headered CSV files as text, each value in the column that its own file's header names.

    Files may order their columns differently and lack some, which are NULL then.
    Columns come in the order of the first file (by path), followed by those that
    only later files have; of columns with one name in a file the first counts.
    ``file_name`` keeps each row's source file.  The driver sees every distinct
    header once, however many files there are.
    """
    headers = file_headers(spark, path)
    distinct = headers.groupBy("header").agg(F.min("_path").alias("first")).orderBy("first").collect()
    names = [next(csv.reader([row["header"].rstrip("\r")], delimiter=sep), []) for row in distinct]
    columns = list(dict.fromkeys(name for header in names for name in header))
    width = max(map(len, names), default=0)
    text = T.StructType([T.StructField(f"_field{i}", T.StringType()) for i in range(width)])
    rows = spark.read.schema(text).options(**CSV_DIALECT, sep=sep).csv(path).select(
        "*", F.col("_metadata.file_path").alias("_path"), source_file(root).alias("file_name"))
    if len(names) == 1:
        return rows.select(*[F.col(f"_field{names[0].index(c)}").alias(c) for c in columns], "file_name")
    numbers = {row["header"]: i for i, row in enumerate(distinct)}
    layout = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]) if numbers else F.lit(None)
    rows = rows.join(broadcast_if_small(headers.select("_path", layout[F.col("header")].alias("_layout"))), "_path")

    def value(column: str) -> Column:
        places: dict[int, list[int]] = {}
        for number, header in enumerate(names):
            if column in header:
                places.setdefault(header.index(column), []).append(number)
        return F.coalesce(*[F.when(F.col("_layout").isin(numbers), F.col(f"_field{place}"))
                            for place, numbers in places.items()])

    return rows.select(*[value(c).alias(c) for c in columns], "file_name")


def read_csv_inferred(spark: SparkSession, path: str, *, root: str | None = None,
                      sep: str = ",") -> DataFrame:
    """A headered CSV folder with column names from the header and types from the data.

    Every field is read as text first, then each column gets the narrowest
    fitting type (:func:`infer_text_types`); ``file_name`` keeps each row's
    source file.
    """
    raw = read_csv_text(spark, path, root=root, sep=sep)
    header = [c for c in raw.columns if c != "file_name"]
    types = infer_text_types(raw, header)
    return raw.select(*apply_types(raw, types), "file_name")
