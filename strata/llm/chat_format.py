"""Rendering of logged conversations as training texts.

A chat is often logged again after every turn, so most logged conversations are
the beginning of a longer one.  A rolling hash over the turns names every
prefix; anti-joins drop the conversations whose whole text is a proper prefix of
another one, and repeats of the same conversation, before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX = ["seq", "hash_a", "hash_b"]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, seq, role, text) of conversations that no longer one continues.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number,
    then by role and text; a row that occurs twice counts once.  A missing role
    counts as ``unknown`` and a missing text as empty.  Of equal conversations
    the one with the least id stays.  Rows without a conv_id are dropped.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    numbered = rows.withColumn("seq", F.row_number().over(order))
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = numbered.select(
        "conv_id", "seq",
        F.bit_xor(F.xxhash64("seq", "role", "text")).over(rolling).alias("hash_a"),
        F.bit_xor(F.xxhash64("text", "seq", "role")).over(rolling).alias("hash_b"),
        F.lead("seq").over(order).isNull().alias("whole"))
    whole = prefixes.where("whole").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("NOT whole").select(*PREFIX).distinct()
    kept = whole.join(continued, PREFIX, "left_anti").select("conv_id")
    return numbered.join(kept, "conv_id", "left_semi").select("conv_id", "seq", "role", "text")


def render(turns: DataFrame, opening: str = "<|%s|>\n", closing: str = "\n<|end|>\n") -> DataFrame:
    """conv_id, n_turns and text of every maximal conversation, each turn between its markers."""
    turn = F.format_string(f"{opening}%s{closing}", "role", "text")
    return (maximal_conversations(turns).groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("seq", turn.alias("t")))).alias("t"))
            .select("conv_id", "n_turns", F.array_join("t.t", "").alias("text")))
