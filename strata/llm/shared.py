"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.session import checkpoint_root


class Scratch:
    """Writes intermediate results as Parquet under ``spark.checkpoint.dir``.

    A written table cuts the lineage: a lost executor re-reads files instead of
    recomputing earlier steps.  Every instance uses a new folder, and ``drop``
    removes only tables that the same instance wrote.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{len(self._paths)}"
        df.write.parquet(path)
        saved = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = (saved, path)
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete a table written by ``save`` once no later step reads it."""
        _, path = self._paths[id(saved)]
        target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        conf = self._spark._jsc.hadoopConfiguration()
        target.getFileSystem(conf).delete(target, True)
