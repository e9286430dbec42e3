"""Snapshot tables for keyed merges, with a commit log of applied sources.

Spark cannot overwrite a table that the same query reads, and a merge must
read the table it replaces.  A :class:`SnapshotTable` therefore writes every
new state to a fresh folder and then commits it by adding one row to its log.  Each
log row has a folder of its own (``<location>/_log/<id>``), so commits that run at
the same time never touch each other's files.  The row names the data folder, the
landed files (or stream batch) the commit applied, and is the single commit point:

* a crash before the log append leaves an unreferenced folder and no change;
* a crash after it is repaired on the next access, which re-points the
  catalog table at the newest committed folder.

So a restarted load resumes at the first unapplied file and never applies a
file twice.  Jobs may refresh one table at the same time; the later commit is the
table's state.  Merges read the state that they replace and need to be the only
writer.  Old folders are kept until removed by their owner.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import SCAN_BYTES

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("data_path", T.StringType(), False),
    T.StructField("sources", T.ArrayType(T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ])), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("rows_written", T.LongType(), True),
    T.StructField("committed_at", T.TimestampType(), False),
])


#: Pointing a catalog table at new files takes several statements.
_CATALOG = threading.Lock()


class SnapshotTable:
    """A catalog table whose state advances by committed snapshots."""

    def __init__(self, spark: SparkSession, name: str, location: str,
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")
        self.log_path = f"{self.location}/_log"
        self.partition_by = list(partition_by or [])
        self._head: Row | None = None

    # -- log -------------------------------------------------------------
    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(self.log_path)
        except AnalysisException:
            return None

    def head(self) -> Row | None:
        """The newest commit in the log (cached after the first read).

        The log alone decides: a crash after the log append can leave the
        catalog table one snapshot behind.
        """
        if self._head is None and (log := self.log()) is not None:
            self._head = log.orderBy(
                F.desc("version"), F.desc("committed_at"), F.desc("data_path")).first()
        return self._head

    def exists(self) -> bool:
        return self.head() is not None

    def applied_sources(self) -> DataFrame:
        """(file_name, landed_at) of every landing applied by a commit."""
        log = self.log()
        if log is None:
            return self.spark.createDataFrame([], "file_name string, landed_at timestamp_ntz")
        return (log.select(F.explode("sources").alias("s"))
                .select("s.file_name", "s.landed_at").distinct())

    def last_batch_id(self) -> int | None:
        log = self.log()
        if log is None:
            return None
        return log.agg(F.max("batch_id")).collect()[0][0]

    # -- data ------------------------------------------------------------
    def read(self) -> DataFrame:
        head = self.head()
        if head is None:
            raise ValueError(f"{self.name} has no committed snapshot")
        self._register(head.data_path)
        return self.spark.table(self.name)

    def last_two(self) -> tuple[DataFrame, DataFrame]:
        """The state before the newest commit and the one after it, from the log alone.

        Before the first commit a table is empty.
        """
        if self.head() is None:
            raise ValueError(f"{self.name} has no committed snapshot")
        newest = (self.log().orderBy(F.desc("version"), F.desc("committed_at"), F.desc("data_path"))
                  .select("data_path").limit(2).collect())
        after, *before = [self.spark.read.parquet(row["data_path"]) for row in newest]
        return (before[0] if before else after.limit(0)), after

    def commit(self, df: DataFrame, *, sources: list[tuple[str, object]] | None = None,
               batch_id: int | None = None) -> int:
        """Write ``df`` as the next snapshot and commit it; returns its version."""
        head = self.head()
        version = 1 if head is None else head.version + 1
        path = f"{self.location}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        # A row group is read by one task, so large ones would undo the bound on what a task scans.
        writer = df.write.mode("errorifexists").options(**{"compression": "zstd", "parquet.block.size": SCAN_BYTES // 2})
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        # Counted from the footers of the files just written.
        rows_written = self.spark.read.schema(df.schema).parquet(path).count()
        entry = [(version, path, [Row(file_name=f, landed_at=t) for f, t in (sources or [])],
                  batch_id, rows_written)]
        log_row = (self.spark.createDataFrame(entry, T.StructType(LOG_SCHEMA.fields[:-1]))
                   .withColumn("committed_at", F.current_timestamp())
                   .select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields]))
        log_row.coalesce(1).write.parquet(f"{self.log_path}/{version:06d}-{uuid.uuid4().hex[:12]}")
        self._head = Row(**{f.name: v for f, v in zip(LOG_SCHEMA.fields, entry[0] + (None,))})
        self._register(path, df.schema)
        return version

    def schema(self):
        """Schema of the current snapshot, or None before the first commit."""
        head = self.head()
        return None if head is None else self.spark.read.parquet(head.data_path).schema

    def _register(self, path: str, schema: T.StructType | None = None) -> None:
        """Point the catalog table at ``path`` (metadata only; no data moves)."""
        with _CATALOG:
            self._point_at(path, schema)

    def _point_at(self, path: str, schema: T.StructType | None) -> None:
        spark = self.spark
        if "." in self.name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name.split('.')[0]}")
        if spark.catalog.tableExists(self.name):
            current = [r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
                       if r.col_name == "Location"]
            if current and current[0].rstrip("/").endswith(path.split("://")[-1].rstrip("/")):
                spark.sql(f"REFRESH TABLE {self.name}")
                return
            if schema is not None and not self.partition_by and spark.table(self.name).schema == schema:
                spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
                spark.sql(f"REFRESH TABLE {self.name}")
                return
            # Dropping an external table removes only its catalog entry.
            spark.sql(f"DROP TABLE {self.name}")
        if schema is None or self.partition_by:
            spark.sql(f"CREATE TABLE {self.name} USING parquet LOCATION '{path}'")
        else:
            spark.catalog.createTable(self.name, path=path, source="parquet", schema=schema)
        if self.partition_by:
            spark.catalog.recoverPartitions(self.name)
