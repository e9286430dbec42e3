"""Keyed merges of landed batches into a table (slowly changing dimension type 1).

Semantics follow SQL ``MERGE`` on plain key equality:

* **upsert** -- a table row whose key equals a batch row's key is replaced by
  that batch row in every column; unmatched batch rows are inserted, repeats
  included; rows no batch touches stay; nothing is deleted.  NULL keys never
  match, so NULL-key rows are always inserted.  Two batch rows matching one
  table row is an error.
* **insert-only** -- batch rows whose key matches no stored row are inserted
  (repeats included); stored rows never change.

:func:`replay` applies a whole sequence of ordered batches in one pass, with
the same result as applying them one after the other: for each key only its
first appearance (how many rows it inserted) and its last appearance (which
row wins) matter.  One shuffle by key over the batch rows handles any number
of batches.  When the batch is provably small it is broadcast and the stored
table is only scanned (anti and semi joins on the key); otherwise the table
and the batch meet in one full outer join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.lookups import broadcast_if_small, is_small

ORD = "_batch"


class BatchConflict(RuntimeError):
    """Two rows of one batch match the same stored row."""

    def __init__(self, message: str, batch: dict | None = None):
        super().__init__(message)
        self.batch = batch


@dataclass
class ReplayResult:
    """Outcome of :func:`replay`."""

    table: DataFrame
    applied: int                 # number of leading batches applied
    conflict: dict | None        # the first failing batch's ordering values


def number_batches(batches: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Attach a 1-based batch ordinal by ``order`` (e.g. landing time, file).

    Returns the rows with ``_batch`` and the small table of distinct batches.
    The ordinal is computed over the distinct batches only (one row per
    landed file), never over the rows.
    """
    if list(order) == [ORD]:
        # Already numbered (e.g. a single batch).
        return batches, batches.select(ORD).distinct()
    ids = batches.select(*order).distinct()
    ids = ids.withColumn(ORD, F.row_number().over(Window.orderBy(*[F.col(c) for c in order])))
    rows = batches.join(broadcast_if_small(ids), list(order), "inner")
    return rows, ids


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def first_conflict(table: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> int | None:
    """Ordinal of the first batch holding two rows for one stored key, if any.

    A key is stored once it is in the table or was inserted by an earlier
    batch; duplicates in the batch that first inserts a key are allowed.
    """
    keys = list(keys)
    per_batch = (rows.where(_not_null(keys)).groupBy(*keys, ORD)
                 .agg(F.count(F.lit(1)).alias("_n")))
    per_key = per_batch.groupBy(*keys).agg(
        F.min(ORD).alias("_first"),
        F.array_sort(F.collect_list(F.when(F.col("_n") >= 2, F.col(ORD)))).alias("_dups"))
    if table is not None:
        batch_keys = broadcast_if_small(per_key.select(*keys))
        stored = (table.where(_not_null(keys)).select(*keys).join(batch_keys, keys, "left_semi")
                  .distinct().withColumn("_stored", F.lit(True)))
        per_key = per_key.join(stored, keys, "left")
    else:
        per_key = per_key.withColumn("_stored", F.lit(False))
    later = F.filter("_dups", lambda x: x > F.col("_first"))
    fail = F.when(F.col("_stored").isNotNull() & F.col("_stored"),
                  F.try_element_at("_dups", F.lit(1))).otherwise(F.try_element_at(later, F.lit(1)))
    return per_key.agg(F.min(fail)).collect()[0][0]


def _outer_batches(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per non-NULL key: its first and last batch, each with its number of rows and one of them.

    Every task reduces a key to one row per batch, and then to the two outer
    batches, before rows are shuffled, so a key with very many rows stays cheap.
    """
    row = F.struct(*[F.col(c) for c in columns])
    per_batch = (rows.where(_not_null(keys)).groupBy(*keys, ORD)
                 .agg(F.struct(ORD, F.count(F.lit(1)).alias("n"), F.max(row).alias("row")).alias("_batch_rows")))
    return per_batch.groupBy(*keys).agg(F.min("_batch_rows").alias("_first"), F.max("_batch_rows").alias("_last"))


def _whole_first_batches(rows: DataFrame, ends: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of the first batch of those keys that it holds more than once."""
    several = ends.where("_first.n > 1").select(*keys, F.col(f"_first.{ORD}").alias(ORD))
    return rows.join(several, [*keys, ORD], "left_semi")


def _winners(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per non-NULL key: the row of its last batch, and how many rows it inserts.

    A key first seen in a batch inserts that batch's rows; later batches
    replace them, so a key seen again keeps ``_copies`` copies of its last row.
    """
    ends = _outer_batches(rows, keys, columns)
    again = F.col(f"_last.{ORD}") > F.col(f"_first.{ORD}")
    single = ends.where(again | (F.col("_first.n") == 1)).select(
        "_last.row.*", F.when(again, F.col("_first.n")).otherwise(F.lit(1)).alias("_copies"))
    repeated = _whole_first_batches(rows, ends.where(~again), keys)
    return single.unionByName(repeated.select(*columns, F.lit(1).cast("bigint").alias("_copies")))


def _repeat(df: DataFrame, columns: list[str]) -> DataFrame:
    return (df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*columns))


def _merge_upsert(table: DataFrame | None, rows: DataFrame, keys: list[str],
                  columns: list[str]) -> DataFrame:
    unkeyed = rows.where(~_not_null(keys)).select(*columns)
    winners = _winners(rows, keys, columns)
    if table is None:
        return _repeat(winners, columns).unionByName(unkeyed)
    stored = table.select(*columns)
    if is_small(winners):
        # A bounded batch: broadcast it and scan the stored table without shuffling it.
        batch_keys = F.broadcast(winners.select(*keys))
        untouched = stored.join(batch_keys, keys, "left_anti")
        hit = stored.select(*keys).join(batch_keys, keys, "left_semi")
        replaced = hit.join(F.broadcast(winners.drop("_copies")), keys, "inner")
        matched = broadcast_if_small(hit.distinct())
        inserted = _repeat(winners.join(matched, keys, "left_anti"), columns)
        return (untouched.unionByName(replaced.select(*columns)).unionByName(inserted)
                .unionByName(unkeyed))
    t = stored.alias("t")
    s_ = winners.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s_, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    in_s = F.col("s._in_s").isNotNull()
    merged = joined.select(
        *[F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns],
        # A replaced stored row stays one row; an inserted key keeps its copies.
        F.when(in_s & F.col(f"t.{keys[0]}").isNull(), F.col("s._copies"))
         .otherwise(F.lit(1)).alias("_copies"))
    return _repeat(merged, columns).unionByName(unkeyed)


def _merge_insert_only(table: DataFrame | None, rows: DataFrame, keys: list[str],
                       columns: list[str]) -> DataFrame:
    keyed = rows.where(_not_null(keys))
    unkeyed = rows.where(~_not_null(keys)).select(*columns)
    ends = _outer_batches(keyed, keys, columns)
    firsts = ends.where("_first.n = 1").select("_first.row.*").unionByName(
        _whole_first_batches(keyed, ends, keys).select(*columns))
    if table is None:
        return firsts.unionByName(unkeyed)
    batch_keys = broadcast_if_small(firsts.select(*keys).distinct())
    stored = table.where(_not_null(keys)).select(*keys).join(batch_keys, keys, "left_semi")
    fresh = firsts.join(stored.distinct(), keys, "left_anti")
    return table.select(*columns).unionByName(fresh).unionByName(unkeyed)


def replay(table: DataFrame | None, batches: DataFrame, keys: Sequence[str], *,
           order: Sequence[str], columns: Sequence[str] | None = None,
           mode: str = "upsert") -> ReplayResult:
    """Apply the batches of ``batches`` (identified by ``order``) in order.

    ``table`` is the stored state (None when the table does not exist yet:
    the first batch creates it).  ``columns`` are the table's columns; batch
    rows must already carry them under the table's names.  When a batch
    conflicts (upsert only), the batches before it are applied and the
    conflict is reported in the result; nothing of the failing batch is.
    """
    keys = list(keys)
    columns = list(columns or (table.columns if table is not None else
                               [c for c in batches.columns if c not in order]))
    rows, ids = number_batches(batches, order)
    conflict = None
    applied = None
    if mode == "upsert":
        bad = first_conflict(table, rows, keys)
        if bad is not None:
            applied = bad - 1
            found = ids.where(F.col(ORD) == bad).limit(1).collect()[0].asDict()
            conflict = {c: found[c] for c in order}
            rows = rows.where(F.col(ORD) < bad)
    if applied is None:
        applied = ids.count()
    if mode == "upsert":
        result = _merge_upsert(table, rows, keys, columns)
    elif mode == "insert_only":
        result = _merge_insert_only(table, rows, keys, columns)
    else:
        raise ValueError(f"unknown merge mode {mode!r}")
    return ReplayResult(result, applied, conflict)


def upsert(table: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Single-batch upsert of ``source`` into ``table`` (every column replaced).

    Raises :class:`BatchConflict` when a stored row has two or more matching
    source rows.
    """
    batch = source.select(*table.columns).withColumn(ORD, F.lit(1))
    result = replay(table, batch, keys, order=[ORD], columns=table.columns)
    if result.conflict is not None:
        raise BatchConflict("two source rows match one stored row")
    return result.table


def insert_missing(table: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert ``source`` rows whose key is not stored yet; stored rows unchanged."""
    batch = source.select(*table.columns).withColumn(ORD, F.lit(1))
    return replay(table, batch, keys, order=[ORD], columns=table.columns,
                  mode="insert_only").table


def audit_changes(before: DataFrame, after: DataFrame, batch: DataFrame, key: str,
                  file_col: str) -> DataFrame:
    """Label each ``after`` row as inserted, updated or untouched by ``batch``.

    *inserted*: its key is NULL or absent from ``before``; *updated*: the key
    was stored and the batch holds it; *untouched* otherwise.
    """
    prior = (before.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.max(file_col).alias("before_source_file")))
    touched = (batch.where(F.col(key).isNotNull()).select(key).distinct()
               .withColumn("_touched", F.lit(True)))
    labelled = after.join(prior, key, "left").join(touched, key, "left")
    change = (F.when(F.col(key).isNull() | F.col("before_source_file").isNull(), "inserted")
              .when(F.col("_touched").isNotNull(), "updated").otherwise("untouched"))
    return labelled.select("*", change.alias("change"))


def changed_keys(before: DataFrame, after: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Keys whose rows differ between two states of a table, in any column or in how often they occur.

    NULL equals NULL, in keys and values.  ``change`` is ``added``, ``removed`` or
    ``changed``; ``rows_*`` and ``amount_*`` are each state's rows and their sum of
    ``amount`` (NULL without one).  Each key's rows are compared by the sums of two
    64-bit hashes over all columns, so only keys and numbers are shuffled.
    """
    columns = after.columns
    # A hash skips NULLs, so it also takes where they stand.
    values = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    hashes = {f"_hash_{seed}": F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") for seed in (1, 2)}

    def side(df: DataFrame, old: bool) -> DataFrame:
        return df.select(*keys, F.col(amount).alias("_amount"), F.lit(old).alias("_old"),
                         *[(h if old else -h).alias(name) for name, h in hashes.items()])

    found = side(before, True).unionByName(side(after, False)).groupBy(*keys).agg(
        F.count_if("_old").alias("rows_before"), F.count_if(~F.col("_old")).alias("rows_after"),
        F.sum(F.when(F.col("_old"), F.col("_amount"))).alias("amount_before"),
        F.sum(F.when(~F.col("_old"), F.col("_amount"))).alias("amount_after"),
        *[F.sum(name).alias(name) for name in hashes])
    found = found.where((F.col("rows_before") != F.col("rows_after")) | (F.col("_hash_1") != 0) | (F.col("_hash_2") != 0))
    change = (F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed")
              .otherwise("changed"))
    return found.select(*keys, change.alias("change"), "rows_before", "rows_after", "amount_before", "amount_after")
