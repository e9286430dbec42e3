"""The scoring model: a plain version of the same sums, odd rows, and a preference for texts with the corpus's word order."""

from collections import Counter
from math import exp, isclose, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.pseudo_likelihood import CLASSES, EDGE, Network, Vocabulary, corpus_counts, hashed_words, likelihoods, score
from strata.llm.wordhash import hash_words, split_text


def test_probabilities_sum_to_one():
    around = np.array([[1, 5], [2, 6], [3, 7], [4, CLASSES]])
    total = sum(np.exp(Network.new().log_probability(around, np.array([c, c]))) for c in range(CLASSES))
    assert np.allclose(total, 1, atol=1e-4)
    words = Vocabulary.from_counts(np.arange(1 << 14))
    assert np.allclose(np.bincount(words.classes, weights=np.exp(words.within)), 1)


def test_a_training_step_follows_the_gradient():
    """The step's squared gradients against differences of the batch's mean log-probability."""
    draw = np.random.default_rng(1)
    around, target = draw.integers(0, EDGE + 1, (4, 500)), draw.integers(0, CLASSES, 500)
    around[1, :300] = 7
    network, squares = Network.new(), Network.from_vector(np.zeros(Network.new().vector().size))
    squares.embed += np.float32(1e-12)
    squares.out += np.float32(1e-12)
    before = network.vector()
    network.train(around, target, squares)
    found = np.sqrt(squares.vector())
    for place in (129 * 32 + 7 * 32 + 3, 7, before.size - 5, before.size - 5 * CLASSES):
        sides = []
        for step in (0.05, -0.05):
            moved = before.copy()
            moved[place] += step
            sides.append(Network.from_vector(moved).log_probability(around, target).astype(np.float64).mean())
        assert found[place] == pytest.approx(abs(sides[0] - sides[1]) / 0.1, rel=0.02, abs=2e-6)


def test_large_scores_do_not_overflow():
    network = Network.new()
    network.out *= 1e5
    around = np.array([[1], [2], [3], [4]])
    assert all(np.isfinite(network.log_probability(around, np.array([c]))).all() for c in range(CLASSES))


def test_counts_cover_every_word(made_up):
    words = hashed_words(made_up[1])
    total = int(words.agg(F.sum(F.octet_length("words") / 4)).first()[0])
    assert total == sum(len(split_text(text)) for text in made_up[0].values())
    assert corpus_counts(words, total).sum() == total > 20_000
    assert len(corpus_counts(words, 1 << 30)) > len(corpus_counts(words, total))


@pytest.mark.parametrize("table", ["documents", "made_up"])
@pytest.mark.parametrize("parts", [1, 7])
def test_scores_equal_a_plain_version(request, table, parts):
    """Every word by itself, with its neighbours as strings and the classes' scores summed one by one."""
    texts, frame = request.getfixturevalue(table)
    texts = {i: text for i, text in texts.items() if len(text or "") < 3000}
    frame = frame.where("text IS NULL OR length(text) < 3000").dropDuplicates(["doc_id"]).repartition(3)
    words = hashed_words(frame)
    vocabulary, network = Vocabulary.from_counts(corpus_counts(words, 1000)), Network.new()
    found = {r["doc_id"]: r["log_likelihood"] for r in likelihoods(words, vocabulary, network, parts).collect()}

    def places(text):
        padded = [None, None, *split_text(text), None, None]
        return [((*padded[at - 2:at], *padded[at + 1:at + 3]), padded[at]) for at in range(2, len(padded) - 2)]

    same = Counter(place for text in texts.values() for place in places(text))
    any_word = Counter(near for text in texts.values() for near, _ in places(text))
    bucket = {w: int(vocabulary.buckets((hash_words([w.decode()])[0] >> np.uint64(32)).astype(np.uint32))[0])
              for _, w in same}
    guesses = {}
    for near, word in same:
        sides = [EDGE if w is None else vocabulary.classes[bucket[w]] for w in near]
        state = np.tanh(sum(network.embed[side, c].astype(float) for side, c in enumerate(sides)))
        scores = [float(state @ network.out[:-1, c]) + float(network.out[-1, c]) for c in range(CLASSES)]
        chosen = exp(scores[vocabulary.classes[bucket[word]]]) / sum(map(exp, scores))
        guesses[near, word] = chosen * exp(vocabulary.within[bucket[word]])
    assert set(found) == set(texts)
    for i, text in texts.items():
        plain = sum(log((same[p] - 1 + guesses[p]) / any_word[p[0]]) for p in places(text))
        assert isclose(found[i], plain, rel_tol=1e-4, abs_tol=1e-6)


def test_a_second_copy_makes_a_text_likelier(spark):
    """Random words: only a table of the whole corpus can tell which texts stand in it twice."""
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda n: F.concat(
        F.lit("w"), F.pmod(F.xxhash64("key", n), F.lit(3000)))), " ")
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 40, F.floor(F.col("id") / 2)).otherwise(
        F.col("id")).alias("key")).select("doc_id", words.alias("text"))
    rows = score(docs).collect()
    assert min(r["per_word"] for r in rows if r["doc_id"] < 40) > max(r["per_word"] for r in rows if r["doc_id"] >= 40) + 1


def test_every_document_is_scored(made_up, no_documents):
    texts, frame = made_up
    rows = {r["doc_id"]: r for r in score(frame).collect()}
    assert set(rows) == set(texts)
    for row in rows.values():
        assert (row["per_word"] is None) == (row["n_words"] == 0)
        assert row["log_likelihood"] < 0 if row["n_words"] else row["log_likelihood"] == 0
    assert score(no_documents).count() == 0


def test_shuffled_words_score_lower(spark):
    """Sentences of a fixed pattern against the same words in another order."""
    words = [F.element_at(F.array(*[F.lit(f"{kind}{i}") for i in range(5)]),
                          (F.pmod(F.xxhash64("id", "n", F.lit(kind)), F.lit(5)) + 1).cast("int"))
             for kind in ("adj", "noun", "verb", "adv")]
    sentences = spark.range(1500).select(F.col("id"), F.explode(F.sequence(F.lit(1), F.lit(12))).alias("n")).select(
        "id", "n", F.concat_ws(" ", *words).alias("s")).groupBy("id").agg(F.concat_ws(" ", F.collect_list("s")).alias("s"))
    odd = F.col("id") % 10 == 0
    docs = sentences.select(F.col("id").alias("doc_id"), F.when(odd, F.array_join(F.transform(
        F.array_sort(F.transform(F.split("s", " "), lambda word, at: F.struct(F.xxhash64("id", at), word.alias("word")))),
        lambda pair: pair["word"]), " ")).otherwise(F.col("s")).alias("text"))
    low, high = score(docs).agg(F.avg(F.when(F.col("doc_id") % 10 == 0, F.col("per_word"))),
                                F.avg(F.when(F.col("doc_id") % 10 != 0, F.col("per_word")))).first()
    assert high > low + 0.5
