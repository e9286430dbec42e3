"""Even shards that keep equal documents together, by balanced label propagation.

Documents with equal texts are a group.  All start in the shard of their hash.
A group moves whole to the shard that most of its members are in; if that one
has no room left, it goes to another one.  Only groups that have settled in a
shard count against its quota.  Groups larger than a shard's room are divided.
A last step moves unlinked documents from overfull shards into the gaps of the
others, so the numbers of rows differ by one at most.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from strata.llm.shared import Scratch

#: Parts of each shard that are numbered side by side.
STRIPES = 256
#: Parts of the groups that want to go to one shard; they are let in part by part.
QUEUE = 4096
#: Groups of more than this part of a quota are placed one by one, and so are the last ones: this many per shard.
SINGLY = 100


def _share(*columns) -> Column:
    """A number from 0 to 1 that the columns determine."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)


def _numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Number the rows of each key from 0, stripe by stripe."""
    stripes = rows.groupBy(key, "stripe").agg(F.count("*").alias("n"))
    offsets = stripes.select(key, "stripe", (F.sum("n").over(
        Window.partitionBy(key).orderBy("stripe")) - F.col("n")).alias("offset"))
    return rows.join(offsets, [key, "stripe"]).withColumn(
        name, F.col("offset") + F.row_number().over(Window.partitionBy(key, "stripe").orderBy("doc_id")) - 1).drop("offset")


def _pack(groups: list[Row], room: list[int]) -> list[tuple[bytearray, int, int, int]]:
    """Place groups one by one, the largest first, and take their rows from ``room``.

    Returns (link, to, low, high): members from number ``low`` to before ``high``
    go to the shard ``to``.  A group that goes whole to one has ``high`` 0.
    """
    placed = []
    for group in sorted(groups, key=lambda g: (-g["size"], g["link"])):
        size, link = group["size"], group["link"]
        homes = [h["shard"] for h in sorted(group["held"], reverse=True)]
        others = sorted(range(len(room)), key=lambda s: (room[s], s))
        shard = next((s for s in homes + others if room[s] >= size), None)
        if shard is not None:
            room[shard] -= size
            placed.append((link, shard, 0, 0))
            continue
        done = 0
        for shard in reversed(others):
            part = min(room[shard], size - done)
            if part:
                room[shard] -= part
                placed.append((link, shard, done, done + part))
                done += part
    return placed


def propagate(groups: DataFrame, room: list[int], scratch: Scratch) -> tuple[list[tuple], DataFrame | None]:
    """Shards of all groups (link, size, held): those placed one by one, as ``_pack`` returns them, and (link, to) of the others.

    ``held`` has (n, tie, shard) for every shard with members; ``room`` has the
    rows that each shard can take.
    """
    room = list(room)
    large = F.col("size") * SINGLY > min(room)
    packed = _pack(groups.where(large).collect(), room)
    groups, whole, turn = groups.where(~large), [], 0
    while groups.count() > SINGLY * len(room):
        ends = list(accumulate(room))
        spot = _share("link", F.lit(turn)) * ends[-1]
        target = reduce(add, [(spot >= end).cast("int") for end in ends[:-1]])
        if not turn:
            is_open = F.array(*[F.lit(r > 0) for r in room])
            home = F.array_max(F.filter("held", lambda h: F.element_at(is_open, h["shard"] + 1)))
            target = F.coalesce(home["shard"], target)
        wishes = scratch.save(groups.select("link", "size", "held", target.alias("to"), F.pmod(
            F.xxhash64("link", F.lit(-1 - turn)), F.lit(QUEUE)).cast("int").alias("place")))
        queue = wishes.groupBy("to", "place").agg(F.sum("size").alias("n")).select(
            "to", "place", F.sum("n").over(Window.partitionBy("to").orderBy("place")).alias("n"))
        fits = queue.where(F.col("n") <= F.element_at(F.array(*[F.lit(r) for r in room]), F.col("to") + 1))
        last = [-1] * len(room)
        for row in fits.groupBy("to").agg(F.max("place").alias("place"), F.max("n").alias("n")).collect():
            last[row["to"]] = row["place"]
            room[row["to"]] -= row["n"]
        settled = F.col("place") <= F.element_at(F.array(*[F.lit(x) for x in last]), F.col("to") + 1)
        whole.append(wishes.where(settled).select("link", "to"))
        groups = wishes.where(~settled).select("link", "size", "held")
        turn += 1
    packed += _pack(groups.collect(), room)
    return packed, reduce(DataFrame.union, whole) if whole else None


def assign(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of every document: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 8.  Slots count from 0 in every
    shard.  NULL texts count as empty.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = scratch.save(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("link"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")))
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    rank = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
    groups = scratch.save(rows.groupBy("link", "shard").agg(F.count("*").alias("n")).groupBy("link").agg(
        F.sum("n").alias("size"), F.collect_list(rank).alias("held")).where("size > 1"))
    packed, whole = propagate(groups, quotas, scratch)
    packed = docs.sparkSession.createDataFrame(packed, "link binary, to int, low bigint, high bigint")
    parts = packed.where("high > 0")
    columns = ["doc_id", "size", "text_crc32", "shard", "to"]
    stripe = F.pmod(F.xxhash64("doc_id", F.lit("stripe")), F.lit(STRIPES)).cast("int")
    found = rows.join(F.broadcast(packed.where("high = 0").select("link", "to")), "link", "left")
    if not parts.isEmpty():
        divided = F.broadcast(parts.select("link").distinct())
        members = _numbered(rows.join(divided, "link", "left_semi").withColumn("stripe", stripe), "link", "number")
        members = members.join(F.broadcast(parts), "link").where("number >= low AND number < high").select(columns)
        found = found.join(divided, "link", "left_anti")
    else:
        members = None
    if whole is not None:
        # Rows of large groups are placed by now, so no link has many rows in this join.
        found = found.where("to IS NOT NULL").select(columns).union(
            found.where("to IS NULL").drop("to").join(whole, "link", "left").select(columns))
    found = found.select(columns) if members is None else found.select(columns).union(members)
    placed = scratch.save(found.select(
        "doc_id", "size", "text_crc32", F.coalesce("to", "shard").alias("shard"),
        (F.when(F.col("to").isNull(), STRIPES).otherwise(0) + stripe).cast("int").alias("stripe")))

    # Linked documents get the first slots and fit into the quota, so those beyond it are unlinked ones.
    slots = _numbered(placed, "shard", "slot")
    counts = {row["shard"]: row["count"] for row in placed.groupBy("shard").count().collect()}
    over, gaps, spare, free = F.lit(None).cast("bigint"), [], 0, 0
    for s, quota in enumerate(quotas):
        extra = counts.get(s, 0) - quota
        if extra > 0:
            over = F.when((F.col("shard") == s) & (F.col("slot") >= quota), F.col("slot") - quota + spare).otherwise(over)
            spare += extra
        elif extra < 0:
            gaps.append((free, free - extra, s, quota + extra))
            free -= extra
    shard, slot = F.col("shard"), F.col("slot")
    for start, end, s, first in gaps:
        here = (F.col("over") >= start) & (F.col("over") < end)
        shard = F.when(here, F.lit(s)).otherwise(shard)
        slot = F.when(here, F.col("over") - start + first).otherwise(slot)
    return slots.withColumn("over", over).select(
        "doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), slot.cast("bigint").alias("slot"))
