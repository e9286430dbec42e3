"""Quality rules learned as a decision list over text statistics.

Sequential covering finds one rule after another: a rule grows by the threshold
that best separates low-quality documents from the rest, is pruned on labelled
documents that it has not seen, and the documents it covers are set aside before
the next rule is sought.  The list becomes one conditional expression in Spark.

Learning looks at counts, not at rows: every feature is cut at a few quantiles,
and all labelled documents are counted per combination of intervals.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import Scratch

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: What rules look at, as SQL over the statistics: mostly shares, which hold for short and long texts.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "shouts_per_word": "n_shouts / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Rule:
    """Documents that meet all conditions (feature, is_above, threshold) are of low quality."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, [
            F.expr(FEATURES[name]) > cut if above else F.expr(FEATURES[name]) <= cut
            for name, above, cut in self.conditions])


def statistics(docs: DataFrame) -> DataFrame:
    """Counts over the words of every whole text, which are runs without ASCII white space.

    Returns doc_id, n_words, word_chars, n_symbols (``#*$%&|<>``), n_shouts
    (``!``), n_dup_lines (lines with a word that equal an earlier one) and
    n_repeat_words (words in runs of eight that occur twice or more, the first
    occurrence included).  A NULL text has no words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def count_of(characters: str) -> Column:
        left = reduce(lambda rest, c: F.replace(rest, F.lit(c), F.lit("")), characters, F.col("text"))
        return (F.char_length("text") - F.char_length(left)).cast("bigint")

    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    trimmed = F.btrim(F.col("text"), F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
                       lambda at: F.xxhash64(F.slice("words", at, WINDOW)))
    return (docs.select("doc_id", text.alias("text"))
            .select("doc_id", count_of(SYMBOLS).alias("n_symbols"), count_of("!").alias("n_shouts"),
                    lines.alias("lines"), words.alias("words"))
            .select("doc_id", "n_symbols", "n_shouts", F.size("words").cast("bigint").alias("n_words"),
                    F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                    F.when(F.size("words") >= WINDOW, runs).alias("runs"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_shouts", "n_dup_lines",
                    F.when(F.size(F.array_distinct("runs")) < F.size("runs"), _covered(F.col("runs")))
                    .otherwise(0).cast("bigint").alias("n_repeat_words")))


def _covered(runs: Column) -> Column:
    """Words covered by the runs that occur more than once."""
    ordered = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

    def repeated(pairs: Column) -> Column:
        def same(at: Column, other: Column) -> Column:
            return F.coalesce(F.get(pairs, at)["run"] == F.get(pairs, other)["run"], F.lit(False))

        return F.array_sort(F.transform(F.filter(
            F.transform(pairs, lambda pair, at: F.struct(pair["at"].alias("at"),
                                                         (same(at, at - 1) | same(at, at + 1)).alias("twice"))),
            lambda pair: pair["twice"]), lambda pair: pair["at"]))

    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return _let(ordered, lambda pairs: F.aggregate(
        repeated(pairs), start,
        lambda seen, at: F.struct((seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last")),
        lambda seen: seen["n"]))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def learn(labelled: DataFrame, cuts: int = 7, most_rules: int = 12, precision: float = 0.8) -> list[Rule]:
    """Decision list for low quality from ``labelled``: the statistics and ``quality`` (1 good, 0 low).

    Every labelled document counts; rows without a label don't.  The driver gets
    one count per combination of feature intervals, at most (cuts + 1) to the
    number of features and in practice few.  A rule stays only if, on the third
    of the documents kept for pruning, ``precision`` of what it covers is of low
    quality, so good documents are left alone.
    """
    labelled = labelled.where("quality IS NOT NULL")
    names = list(FEATURES)
    shares = [(i + 1) / (cuts + 1) for i in range(cuts)]
    low = F.col("quality") == 0
    found = labelled.agg(*[F.percentile_approx(F.when(low, F.expr(FEATURES[n])), shares).alias(n) for n in names],
                         *[F.percentile_approx(F.when(~low, F.expr(FEATURES[n])), [0.01, 0.1, 0.5, 0.9, 0.99])
                           .alias(f"good_{n}") for n in names]).first()
    edges = {n: sorted({*(found[n] or []), *(found[f"good_{n}"] or [])}) for n in names}

    def interval(name: str) -> Column:
        return reduce(lambda a, b: a + b, [(F.expr(FEATURES[name]) > cut).cast("int") for cut in edges[name]], F.lit(0))

    cells = [(tuple(row[:len(names)]), row["pruning"], row["low"], row["good"]) for row in labelled.groupBy(
        *[interval(n).alias(n) for n in names], (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning")
    ).agg(F.count_if(low).alias("low"), F.count_if(~low).alias("good")).collect()]

    def covers(conditions, cell) -> bool:
        return all((cell[i] > k) == above for i, above, k in conditions)

    def totals(conditions, pruning: bool) -> tuple[int, int]:
        hit = [c for c in cells if c[1] == pruning and covers(conditions, c[0])]
        return sum(c[2] for c in hit), sum(c[3] for c in hit)

    rules: list[Rule] = []
    while len(rules) < most_rules:
        conditions: list[tuple[int, bool, int]] = []
        bad, good = totals(conditions, False)
        while bad and good:
            share = log2(bad / (bad + good))
            options = [(b * (log2(b / (b + g)) - share), (i, above, k))
                       for i, n in enumerate(names) for k in range(len(edges[n])) for above in (True, False)
                       for b, g in [totals([*conditions, (i, above, k)], False)] if b]
            gain, best = max(options, default=(0, None))
            if gain <= 1e-9:
                break
            conditions.append(best)
            bad, good = totals(conditions, False)

        def worth(n: int) -> float:
            b, g = totals(conditions[:n], True)
            return (b - g) / (b + g) if b + g else -1.0

        if not conditions:
            break
        conditions = conditions[:max(range(1, len(conditions) + 1), key=lambda n: (worth(n), -n))]
        bad, good = totals(conditions, True)
        if not bad or bad < precision * (bad + good):
            break
        rules.append(Rule(tuple((names[i], above, edges[names[i]][k]) for i, above, k in conditions)))
        cells = [c for c in cells if not covers(conditions, c[0])]
    return rules


def passes(rules: list[Rule]) -> Column:
    """True where no rule of the list fires; the first that does decides."""
    if not rules:
        return F.lit(True)
    verdict = F.when(rules[0].column(), False)
    for rule in rules[1:]:
        verdict = verdict.when(rule.column(), False)
    return verdict.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document, base_failed and kept.

    The base rule fails documents of fewer than 20 words and those in which over
    30 percent of the words stand in repeated runs.  The learned rules decide on
    the others.  ``labels`` has doc_id and quality.
    """
    found = Scratch(docs.sparkSession, "statistics").save(statistics(docs)).withColumn(
        "base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))
    rules = learn(found.where("NOT base_failed").join(labels.select("doc_id", "quality"), "doc_id"))
    return found.withColumn("kept", ~F.col("base_failed") & passes(rules))
