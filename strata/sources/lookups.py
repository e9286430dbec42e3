"""Small lookup relations and size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's own default broadcast threshold.
BROADCAST_MAX_BYTES = 10 * 1024 * 1024


def is_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether the optimizer's size estimate allows a broadcast; runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when :func:`is_small`.

    An unmarked relation goes to the planner; adaptive execution still
    broadcasts it when it turns out small at run time, and shuffles otherwise.
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


def single_value(df: DataFrame, column: str, what: str) -> object:
    """The one value of ``column`` in ``df``; fails unless exactly one row exists."""
    rows = df.select(column).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one {what}, found {len(rows)}")
    return rows[0][0]
