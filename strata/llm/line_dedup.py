"""Removal of lines that many documents share.

The keys seen so far live in levelled runs, each sorted by key.  A new batch is
merge-joined against the runs to find the keys nobody holds yet, and adds those
as a run of its own; when a level is full its runs are compacted into one run
of the next level.  Batches go from the largest document ids to the smallest,
so the first holder of a key is the document that keeps its lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import Scratch

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Levelled runs of (key, holder), sorted by key; a key occurs in one run only."""

    def __init__(self, scratch: Scratch, fanout: int = 3) -> None:
        self._scratch = scratch
        self._fanout = fanout
        self._levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self._levels for run in level]

    def add(self, batch: DataFrame) -> None:
        """Store the batch's keys that no run holds; ``batch`` has each key once."""
        fresh = reduce(lambda rest, run: rest.join(run.select("key").hint("merge"), "key", "left_anti"),
                       self.runs(), batch)
        self._levels[0].append(self._scratch.save(fresh.sortWithinPartitions("key")))
        for depth, level in enumerate(self._levels):
            if len(level) < self._fanout:
                break
            merged = reduce(DataFrame.unionByName, level)
            if depth + 1 == len(self._levels):
                self._levels.append([])
            self._levels[depth + 1].append(
                self._scratch.save(merged.repartition("key").sortWithinPartitions("key")))
            for run in level:
                self._scratch.drop(run)
            level.clear()

    def holders(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.runs())


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII takes the fast built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def line_key(line: Column, min_chars: int) -> Column:
    """128-bit key of a trimmed, lower-cased line; NULL when it is too short to count."""
    trimmed = F.btrim(line, F.lit(SPACES))
    return F.when(F.char_length(trimmed) >= min_chars, F.unhex(F.md5(ascii_lower(trimmed))))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4,
                      carried: Column | None = None) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents share from all but the last one.

    ``docs`` needs a unique ``doc_id`` and ``text``.  Lines are compared without
    white space around them and without the case of A-Z; keys shorter than
    ``min_chars`` code points never count.  A document's own repeats of a line
    count once and stay or go together.  Returns doc_id, n_lines, n_dropped,
    kept_text and, if it is given, ``carried``.  NULL and empty texts have one empty line, which stays.
    """
    scratch = Scratch(docs.sparkSession, "shared-lines")
    extra = [] if carried is None else ["carried"]
    docs = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"),
                       *[carried.alias(name) for name in extra])
    lines = F.split("text", "\n")

    def key(line: Column) -> Column:
        return line_key(line, min_chars)

    postings = scratch.save(docs.select(
        "doc_id", F.explode(F.array_distinct(F.transform(lines, key))).alias("key")).where("key IS NOT NULL"))
    # Stored first, so that the join can broadcast the keys or split the partition of a very common one.
    common = scratch.save(postings.groupBy("key").count().where(F.col("count") >= min_docs).select("key"))
    shared = scratch.save(postings.join(common, "key", "left_semi"))
    scratch.drop(postings)

    low, high = shared.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return docs.select("doc_id", F.size(lines).cast("bigint").alias("n_lines"),
                           F.lit(0).cast("bigint").alias("n_dropped"), F.col("text").alias("kept_text"), *extra)
    runs = LineRuns(scratch)
    edges = [high + 1 - (high + 1 - low) * i // batches for i in range(batches + 1)]
    for above, start in zip(edges, edges[1:]):
        batch = shared.where((F.col("doc_id") >= start) & (F.col("doc_id") < above))
        runs.add(batch.groupBy("key").agg(F.max("doc_id").alias("holder")))

    dropped = (shared.join(runs.holders(), "key").where("doc_id <> holder")
               .groupBy("doc_id").agg(F.collect_list("key").alias("dropped")))
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("dropped", key(line)), F.lit(False)))
    return (docs.join(dropped, "doc_id", "left")
            .select("doc_id", "text", "dropped", lines.alias("lines"), *extra)
            .select("doc_id", F.size("lines").cast("bigint").alias("n_lines"), "text",
                    F.when(F.col("dropped").isNotNull(), kept).alias("kept"), *extra)
            .select("doc_id", "n_lines",
                    F.coalesce(F.col("n_lines") - F.size("kept"), F.lit(0)).cast("bigint").alias("n_dropped"),
                    F.coalesce(F.array_join("kept", "\n"), F.col("text")).alias("kept_text"), *extra))
