"""Collocations against a plain count of every run of words."""

import random
import re
from collections import Counter

import pytest

from strata.llm import phrases
from strata.llm.phrases import PhraseRules, collocations


def expected(rows, rules):
    counts, totals, first = Counter(), Counter(), {}
    for doc, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, rules.longest + 1):
                for i in range(len(words) - size + 1):
                    key = lang, tuple(words[i:i + size])
                    counts[key] += 1
                    first[key] = min(first.get(key, doc), doc)
    often = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= rules.least_count}
    covered = Counter()
    for (lang, words), a in often.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                covered[lang, words[i:i + size]] = max(covered[lang, words[i:i + size]], a)
    ranked = {}
    for (lang, words), a in often.items():
        if covered[lang, words] * 100 >= rules.covered_percent * a and covered[lang, words]:
            continue
        score, _, l, r = min((1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
                              counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
        ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, first[lang, words]))
    return {(lang, rank): (phrase.decode(), -a, l, r, totals[lang], -score, doc) for lang, found in ranked.items()
            for rank, (score, a, phrase, l, r, doc) in enumerate(sorted(found)[:rules.reported], 1)}


def collected(frame):
    return {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"], r["first_doc"])
            for r in frame.collect()}


@pytest.mark.parametrize("rules", [PhraseRules(least_count=9), PhraseRules(least_count=4, covered_percent=80, reported=50)])
def test_stored_documents(documents, rules):
    _, frame = documents
    rows = [tuple(r) for r in frame.select("doc_id", "text", "lang").collect()]
    assert collected(collocations(frame, rules)) == expected(rows, rules)


@pytest.mark.parametrize("filter_bits", [8, 27])
def test_odd_texts_long_texts_and_shared_fingerprints(spark, monkeypatch, made_up, filter_bits):
    """With a small bit table every run is listed, so all rare ones pass through the last count too."""
    draw = random.Random(1)
    monkeypatch.setattr(phrases, "PART_BYTES", 300)
    rows = [(i, text, ["en", None, ""][i % 3]) for i, text in made_up[0].items()]
    rows += [(900 + i, " \t".join(draw.choices(["New", "york", "the", "City.", "hall;", "of"], k=400)), "en") for i in range(9)]
    frame = spark.createDataFrame(rows * 2, "doc_id long, text string, lang string").selectExpr("*", "1 AS n", "2 AS phrase")
    rules = PhraseRules(least_count=6, filter_bits=filter_bits)
    assert collected(collocations(frame, rules)) == expected(rows * 2, rules)


def test_runs_with_one_fingerprint_are_counted_apart(monkeypatch):
    """All fingerprints are made to fall on 512 values."""
    real = phrases.Runs.fingerprints
    monkeypatch.setattr(phrases.Runs, "fingerprints", lambda *a: real(*a) & phrases.np.uint64(511))
    runs = phrases.Runs([b"a b c a b", b"b c\nd"], phrases.np.zeros(2, phrases.np.uint64), [9, 5])
    ids = runs.word_ids().tolist()
    assert [ids[i] == ids[j] for i, j in [(0, 3), (1, 4), (1, 5), (0, 1), (2, 7)]] == [True, True, True, False, False]


def test_no_documents(no_documents):
    assert collocations(no_documents).count() == 0
