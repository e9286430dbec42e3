"""Near-duplicate classes against all pairs, and the signature's estimate against exact values."""

import re

import numpy as np
import pytest

from strata.llm.components import connected
from strata.llm.near_dedup import near_duplicates, own_shingles, shingle_marks, signatures
from strata.llm.shared import Scratch
from strata.llm.wordhash import mix

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def shingles(text):
    found = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def classes(texts, threshold=0.8):
    """Connected groups over all pairs that share a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    holders = {}
    for i in ids:
        for other in {j for s in sets[i] for j in holders.get(s, ())}:
            common = len(sets[i] & sets[other])
            if common >= threshold * (len(sets[i]) + len(sets[other]) - common):
                a, b = sorted((find(i), find(other)))
                root[b] = a
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("table", ["documents", "made_up"])
def test_classes_match_all_pairs(request, table):
    texts, frame = request.getfixturevalue(table)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(frame).collect()}
    assert found == classes(texts)


def test_repeated_lines_do_not_hide_a_pair(spark):
    """Texts with nearly the same shingles, of which one repeats a line fifty times."""
    texts = {}
    for pair in range(20):
        text = " ".join(f"w{pair}x{i}" for i in range(200))
        line = " ".join(f"l{pair}x{i}" for i in range(20))
        texts |= {2 * pair: text, 2 * pair + 1: f"{text} " + f"{line} " * 50}
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == classes(texts) == {i: i // 2 * 2 for i in texts}


def test_short_texts_match_only_if_equal(spark):
    """Very many texts of two words, all different but for the last ten."""
    rows = spark.range(400_000).selectExpr("id AS doc_id", "concat('title', id % 700, ' n', least(id, 399990) div 7) AS text")
    found = near_duplicates(rows)
    equal = rows.groupBy("text").agg({"doc_id": "min"}).count()
    assert found.select("class_id").distinct().count() == equal


def test_no_rows(no_documents):
    assert near_duplicates(no_documents).count() == 0


def test_registers_agree_with_probability_jaccard():
    weights = np.array([[1.0] * 60 + [0] * 20 + [5.0] * 4, [2.0] * 40 + [0] * 20 + [1.0] * 20 + [5.0] * 4])
    owner, element = np.nonzero(weights)
    size = 4096
    found = signatures(owner, mix(element.astype(np.uint64) + np.uint64(9)), weights[owner, element], 2, size)
    both = np.flatnonzero((weights > 0).all(axis=0))
    exact = sum(1 / np.maximum(weights[0] / weights[0, i], weights[1] / weights[1, i]).sum() for i in both)
    assert abs((found[0] == found[1]).mean() - exact) < 0.04


def test_components_of_a_chain_a_star_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(400, 450)] + [(2, 1), (1, 2)]
    found = {r["node"]: r["component"] for r in connected(
        spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "graph")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 400 for i in [*range(400, 450), 500]} | {1: 1, 2: 1}


def test_many_edits_of_one_text(spark):
    """One text with more and more of its words replaced: half the edits have no partner, but share bands."""
    draw = np.random.default_rng(9)
    source = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(300):
        words = list(source)
        for at in draw.choice(150, i % 12, replace=False):
            words[at] = f"new{draw.integers(40) if i % 2 else i * 1000 + at}"
        texts[i] = " ".join(words)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    wanted = classes(texts)
    assert found == wanted
    assert 50 < len(set(wanted.values())) < 250


def test_own_shingles_are_those_of_one_text(spark):
    sets = {1: [1, 2, 3], 2: [3, 4], 3: [], 4: [3, 2]}
    rows = [(doc, bytearray(np.array(s, np.int32).tobytes())) for doc, s in sets.items()]
    found = own_shingles(spark.createDataFrame(rows, "doc long, shingles binary")).collect()
    assert {r["doc"]: r["own"] for r in found} == {1: 1, 2: 1}


def test_marks_never_differ_more_than_the_sets():
    """Sets that share more and less, and an empty one."""
    draw = np.random.default_rng(3)
    pool = np.unique(draw.integers(0, 1 << 32, 600, np.uint64))
    sets = [np.sort(draw.choice(pool, n, replace=False)) for n in (0, 1, 60, 300, 550, 560)] + [pool, pool[1:], np.delete(pool, np.arange(0, 600, 15))]
    marks = shingle_marks(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets), len(sets))
    for a, some in zip(marks, sets):
        for b, others in zip(marks, sets):
            bits = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
            apart = len(np.setxor1d(some, others))
            assert bits <= apart and (bits - apart) % 2 == 0
            assert apart > 40 or bits >= apart - 16
