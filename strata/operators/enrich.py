"""Lookup joins that enrich a relation with attributes of another."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.lookups import broadcast_if_small

MATCHED = "_matched"


def enrich(df: DataFrame, dim: DataFrame, keys: Sequence[str], defaults: Mapping[str, object],
           *, keep_match_flag: bool = False) -> DataFrame:
    """Left join ``dim`` on equal ``keys``; misses get ``defaults`` per column.

    Only a lookup miss receives the default: a matched NULL attribute stays
    NULL.  With ``keep_match_flag`` the output keeps ``_matched`` (true when
    the row found a ``dim`` row) for miss reports.
    """
    keys = list(keys)
    right = dim.withColumn(MATCHED, F.lit(True))
    joined = df.join(right, keys, "left")
    hit = F.col(MATCHED).isNotNull()
    out = joined.select(
        *[(F.when(hit, F.col(c)).otherwise(F.lit(defaults[c])).alias(c)
           if c in defaults else F.col(c)) for c in joined.columns if c != MATCHED],
        hit.alias(MATCHED))
    return out if keep_match_flag else out.drop(MATCHED)


def lookup_normalized(df: DataFrame, lookup: DataFrame, key: Column, lookup_key: str,
                      take: Sequence[str]) -> DataFrame:
    """Left join a small lookup on a normalized key (e.g. trimmed, upper-cased code).

    The lookup is broadcast after a size check; the stored value stays raw.
    """
    right = broadcast_if_small(lookup.select(F.col(lookup_key).alias("_lk"), *take))
    return df.join(right, key == F.col("_lk"), "left").drop("_lk")
