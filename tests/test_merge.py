"""Keyed merges against a brute-force, one-batch-at-a-time model."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators.merge import BatchConflict, audit_changes, insert_missing, replay, upsert

SCHEMA = "k string, v int, b int"


def sequential(batches: list[list[tuple]], mode: str) -> tuple[list[tuple], int]:
    """Apply batches one by one; returns the state and how many were applied."""
    state: list[tuple] | None = None
    for i, batch in enumerate(batches):
        if state is None:
            state = list(batch)
            continue
        stored = {r[0] for r in state if r[0] is not None}
        if mode == "upsert":
            counts = Counter(r[0] for r in batch if r[0] is not None)
            if any(counts[k] >= 2 for k in stored):
                return state, i
            single = {r[0]: r for r in batch if r[0] is not None and counts[r[0]] == 1}
            state = [single.get(r[0], r) if r[0] is not None else r for r in state]
        state += [r for r in batch if r[0] is None or r[0] not in stored]
    return state or [], len(batches)


def run_replay(spark, batches, mode):
    rows = [(k, v, i + 1) for i, batch in enumerate(batches) for (k, v, _) in batch]
    df = spark.createDataFrame(rows, SCHEMA)
    result = replay(None, df, ["k"], order=["b"], columns=["k", "v"], mode=mode)
    return sorted(map(tuple, result.table.collect()), key=repr), result


def as_batches(raw):
    return [[(k, v, i) for k, v in batch] for i, batch in enumerate(raw)]


@pytest.mark.parametrize("mode", ["upsert", "insert_only"])
@pytest.mark.parametrize("seed", range(4))
def test_replay_equals_sequential(spark, mode, seed):
    rnd = random.Random(seed)
    keys = ["a", "b", "c", None]
    raw = [[(rnd.choice(keys), rnd.randint(0, 9)) for _ in range(rnd.randint(0, 4))]
           for _ in range(rnd.randint(1, 5))]
    raw = [b for b in raw if b] or [[("a", 1)]]
    expected, applied = sequential([[(k, v) for k, v in b] for b in raw], mode)
    got, result = run_replay(spark, as_batches(raw), mode)
    assert result.applied == applied
    assert got == sorted(map(tuple, expected), key=repr)


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, v int")


TARGET = [("a", 1), ("b", 2), (None, 9)]


@pytest.mark.parametrize("source, upserted, inserted", [
    ([("b", 5), ("c", 3)], [("a", 1), ("b", 5), ("c", 3), (None, 9)],
     [("a", 1), ("b", 2), ("c", 3), (None, 9)]),
    ([("b", None)], [("a", 1), ("b", None), (None, 9)], TARGET),
    ([(None, 9)], TARGET + [(None, 9)], TARGET + [(None, 9)]),
    ([("c", 3), ("c", 4)], TARGET + [("c", 3), ("c", 4)], TARGET + [("c", 3), ("c", 4)]),
    ([], TARGET, TARGET),
])
def test_merge_cases(spark, source, upserted, inserted):
    t, s = frame(spark, TARGET), frame(spark, source)
    assert sorted(map(tuple, upsert(t, s, ["k"]).collect()), key=repr) == sorted(upserted, key=repr)
    assert sorted(map(tuple, insert_missing(t, s, ["k"]).collect()), key=repr) == sorted(inserted,
                                                                                        key=repr)


def test_two_source_rows_for_one_stored_row_fail(spark):
    with pytest.raises(BatchConflict):
        upsert(frame(spark, TARGET), frame(spark, [("b", 5), ("b", 6)]), ["k"])
    unchanged = insert_missing(frame(spark, TARGET), frame(spark, [("b", 5), ("b", 6)]), ["k"])
    assert sorted(map(tuple, unchanged.collect()), key=repr) == sorted(TARGET, key=repr)


def test_duplicate_stored_rows_are_each_replaced(spark):
    t = frame(spark, [("a", 1), ("a", 2)])
    out = upsert(t, frame(spark, [("a", 7)]), ["k"])
    assert sorted(map(tuple, out.collect())) == [("a", 7), ("a", 7)]


def test_upsert_is_idempotent_on_unique_keys(spark):
    t = frame(spark, [("a", 1), ("b", 2)])
    s = frame(spark, [("b", 5), ("c", 3)])
    once = upsert(t, s, ["k"])
    twice = upsert(once, s, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_audit_labels(spark):
    before = spark.createDataFrame([("a", "f1"), ("b", "f1")], "k string, src string")
    batch = spark.createDataFrame([("b", "f2"), ("c", "f2"), (None, "f2")], "k string, src string")
    after = upsert(before, batch, ["k"])
    out = audit_changes(before, after, batch, "k", "src")
    got = sorted(((r.k, r.change, r.before_source_file) for r in out.collect()), key=repr)
    assert got == sorted([("a", "untouched", "f1"), ("b", "updated", "f1"), ("c", "inserted", None),
                          (None, "inserted", None)], key=repr)


def test_replay_reports_first_conflicting_batch(spark):
    rows = [("a", 1, 1), ("a", 2, 2), ("a", 3, 2), ("b", 1, 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    result = replay(None, df, ["k"], order=["b"], columns=["k", "v"])
    assert result.applied == 1 and result.conflict == {"b": 2}
    assert [tuple(r) for r in result.table.collect()] == [("a", 1)]


def test_replay_over_stored_table(spark):
    table = frame(spark, [("a", 0), ("z", 0)])
    rows = spark.createDataFrame([("a", 1, 1), ("n", 2, 1), ("a", 5, 2), ("n", 6, 2),
                                  ("n", 7, 3)], SCHEMA)
    result = replay(table, rows, ["k"], order=["b"], columns=["k", "v"])
    got = sorted(map(tuple, result.table.where(F.col("k").isNotNull()).collect()))
    assert got == [("a", 5), ("n", 7), ("z", 0)]


@pytest.mark.parametrize("mode", ["upsert", "insert_only"])
@pytest.mark.parametrize("seed", range(3))
def test_replay_over_table_without_broadcast(spark, monkeypatch, mode, seed):
    """The shuffle-join plan for batches too large to broadcast gives the same rows."""
    import strata.operators.merge as merge
    rnd = random.Random(100 + seed)
    keys = ["a", "b", "c", "d", None]
    stored = [(rnd.choice(keys), rnd.randint(0, 9)) for _ in range(5)]
    raw = [[(rnd.choice(keys), rnd.randint(0, 9)) for _ in range(rnd.randint(1, 4))]
           for _ in range(3)]
    expected, applied = sequential([stored] + raw, mode)
    rows = [(k, v, i + 1) for i, batch in enumerate(raw) for (k, v) in batch]
    for small in (True, False):
        monkeypatch.setattr(merge, "is_small", lambda df, *a, **k: small)
        result = replay(frame(spark, stored), spark.createDataFrame(rows, SCHEMA), ["k"],
                        order=["b"], columns=["k", "v"], mode=mode)
        assert result.applied == applied - 1
        got = sorted(map(tuple, result.table.collect()), key=repr)
        assert got == sorted(map(tuple, expected), key=repr)


@pytest.mark.parametrize("mode", ["upsert", "insert_only"])
def test_a_key_in_a_third_of_all_rows_is_reduced_before_the_shuffle(spark, mode):
    """Of 3000 batches each brings the hot key once and two keys of its own; the first brings it 40 times."""
    batches = spark.range(9000).selectExpr(
        "CAST(id DIV 3 AS INT) AS b", "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('k', id) END AS k", "id AS v")
    batches = batches.union(batches.where("b = 0 AND k = 'hot'").selectExpr("b", "k", "explode(sequence(1, 39)) AS v"))
    result = replay(None, batches.repartition(4), ["k"], order=["b"], columns=["k", "v"], mode=mode)
    found = Counter(map(tuple, result.table.collect()))
    assert result.conflict is None and sum(found.values()) == 6040
    hot = {v: n for (k, v), n in found.items() if k == "hot"}
    assert hot == ({8997: 40} if mode == "upsert" else {v: 1 for v in range(40)})
