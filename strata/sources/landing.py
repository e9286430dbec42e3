"""Landing readers and lineage columns.

A *landing* is the raw input of a load job: one row per line of a headered
file, plus ``file_name`` (the file the line came from) and ``landed_at`` (when
that file arrived).  Landings come either from CSV files in a landing folder
(:func:`read_landing_csv`, lineage taken from Spark's hidden ``_metadata``
column) or from a table that already holds landed lines
(:func:`read_landing_table`).  Every later step only sees the DataFrame, so
both kinds feed the same jobs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.sources.lookups import broadcast_if_small

FILE = "file_name"
LANDED = "landed_at"


#: How landing files are written: an empty field is NULL and a quoted empty one is empty text, quotes
#: are doubled, and text keeps its outer spaces.  No field holds the character that stands for NULL.
CSV_DIALECT = {"header": True, "escape": '"', "nullValue": "\x00", "emptyValue": "", "lineSep": "\n",
               "mode": "PERMISSIVE"}


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """A landing stored as a Parquet table (lines plus ``file_name``/``landed_at``)."""
    return spark.read.parquet(path)


def read_landing_csv(spark: SparkSession, path: str, schema: StructType, *,
                     root: str | None = None, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Headered CSV files bound by position to ``schema``; bad fields become NULL.

    ``file_name`` is the file's path (relative to ``root`` when given) and
    ``landed_at`` its modification time, i.e. when it arrived.  ``multi_line``
    allows line breaks inside quoted text; each file is then read by one task.
    """
    df = spark.read.schema(schema).options(**CSV_DIALECT, sep=sep, multiLine=multi_line).csv(path)
    return df.select(*schema.fieldNames(),
                     source_file(root).alias(FILE),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias(LANDED))


RAW_LINE = "raw_line"


def read_landing_lines(spark: SparkSession, path: str, schema: StructType, *, root: str | None = None,
                       sep: str = ",") -> DataFrame:
    """Headered CSV files with malformed lines kept apart: the data columns, ``raw_line`` and lineage.

    A line with as many fields as the schema gives its values, and ``raw_line``
    is NULL.  Any other line is malformed: ``raw_line`` is its full text, and the
    data columns hold its fields as far as there are any.  Quoted text may hold line breaks, so each
    file is read by one task.
    """
    fields = StructType([*schema.fields, StructField(RAW_LINE, StringType())])
    lines = spark.read.schema(fields).options(
        **CSV_DIALECT, sep=sep, multiLine=True, columnNameOfCorruptRecord=RAW_LINE, columnPruning=False).csv(path)
    return lines.select(*schema.fieldNames(), RAW_LINE, source_file(root).alias(FILE),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias(LANDED))


def with_landing_log(landing: DataFrame, log: DataFrame) -> DataFrame:
    """Landed lines whose file and landing time come from a log instead of the file system.

    ``log`` has one row per folder of files: ``folder`` (the first part of the
    lines' relative ``file_name``), ``file_name`` and, if it was kept, ``landed_at``.
    """
    data = [c for c in landing.columns if c not in (FILE, LANDED)]
    lineage = [c for c in (FILE, LANDED) if c in log.columns]
    return (landing.select(*data, F.substring_index(FILE, "/", 1).alias("folder"))
            .join(broadcast_if_small(log), "folder").select(*data, *lineage))


# A URI scheme and authority, e.g. "file:", "file://" or "s3a://bucket".
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def source_file(root: str | None = None) -> Column:
    """The input file of each row, optionally relative to the folder ``root``.

    Scheme and authority are ignored when matching ``root``, so a root given
    as a plain path matches ``file:`` paths and the reverse.
    """
    path = F.col("_metadata.file_path")
    if root is None:
        return path
    prefix = re.sub(_SCHEME, "", root).rstrip("/") + "/"
    bare = F.regexp_replace(path, _SCHEME, "")
    return F.when(F.startswith(bare, F.lit(prefix)),
                  F.substring(bare, len(prefix) + 1, 1 << 20)).otherwise(path)


def declared(df: DataFrame, schema: StructType) -> list[Column]:
    """The declared data columns, in declared order and type."""
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]


def with_lineage(landing: DataFrame, schema: StructType, *, file_as: str, time_as: str,
                 time_first: bool = False, at: Column | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Declared data columns plus the source file, a load-time stamp and the ``keep`` columns.

    The stamp is ``current_timestamp()`` unless ``at`` is given; Spark
    evaluates it once per query, so every row of one load shares it.
    """
    stamp = (F.current_timestamp() if at is None else at).alias(time_as)
    file = F.col(FILE).alias(file_as)
    audit = [stamp, file] if time_first else [file, stamp]
    return landing.select(*declared(landing, schema), *audit, *keep)


def file_landing_times(landing: DataFrame) -> DataFrame:
    """One row per landed file with its latest landing time.

    Silver survivor rules rank rows by when their file landed; bronze tables
    keep only the file name, so this small log restores the landing time.
    """
    return landing.groupBy(FILE).agg(F.max(LANDED).alias(LANDED))
