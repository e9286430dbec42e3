"""Text statistics against a plain Python version, and rules on documents they have not seen."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.quality_rules import judge, learn, passes, statistics


def expected(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    places = defaultdict(list)
    for at in range(len(words) - 7):
        places[tuple(words[at:at + 8])].append(at)
    repeated = {at + step for found in places.values() if len(found) > 1 for at in found for step in range(8)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("table", ["documents", "made_up"])
def test_statistics(request, table):
    texts, frame = request.getfixturevalue(table)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r["doc_id"]: tuple(r[n] for n in names) for r in statistics(frame).collect()}
    assert found == {i: expected(text) for i, text in texts.items()}


def test_rules_hold_on_unseen_documents(spark, data_root):
    read = {n: spark.read.parquet(f"{data_root}/sf0.1/{n}.parquet") for n in ("documents", "labels")}
    unseen = F.col("doc_id") % 4 == 0
    judged = judge(read["documents"], read["labels"].where(~unseen)).join(read["labels"].where(unseen), "doc_id")
    judged = judged.where("NOT base_failed")
    low, good = judged.agg(F.avg(F.when(F.col("quality") == 0, (~F.col("kept")).cast("int"))),
                           F.avg(F.when(F.col("quality") == 1, F.col("kept").cast("int")))).first()
    assert low > 0.85 and good > 0.99


def test_without_labels_the_base_rule_decides(spark, made_up, no_documents):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    rows = judge(made_up[1], labels).collect()
    assert len(rows) == len(made_up[0]) and all(r["kept"] != r["base_failed"] for r in rows)
    assert judge(no_documents, labels).count() == 0


def test_noise_gives_no_rule(spark):
    rows = spark.range(2000).select(
        F.col("id").alias("doc_id"), (F.xxhash64("id") % 2 == 0).cast("int").alias("quality"),
        *[F.pmod(F.xxhash64("id", F.lit(n)), F.lit(50)).alias(n) for n in
          ("n_words", "word_chars", "n_symbols", "n_shouts", "n_dup_lines", "n_repeat_words")])
    assert rows.where(~passes(learn(rows))).count() < 100
