"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Parse and render timestamps in UTC.

    Landing timestamps carry no zone; the jobs treat every wall-clock value as
    UTC so that parsing, ``hour()`` and month truncation never depend on where
    the cluster runs.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


#: The most that one task reads of a table whose lines it sorts.
SCAN_BYTES = 16 << 20


def bound_scan_tasks(spark: SparkSession) -> None:
    """Let no task read more than 16 MB of a table, for plans that sort what they scan.

    Such a task holds its lines uncompressed, at ten to twenty times their size in
    the table; with Spark's default of 128 MB it would spill them to disk.
    """
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(SCAN_BYTES))


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Falls back to a folder inside the warehouse, which is shared storage too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{warehouse_root(spark)}/_checkpoints"
