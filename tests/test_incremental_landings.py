"""Incremental loads over the real landings against a file-by-file Python replay."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from strata.operators.merge import BatchConflict
from strata.plans import jobs
from strata.plans.incremental import BRANDS, CALENDAR, CUSTOMERS, PRODUCTS


def file_by_file(rows: list[dict], key: str, mode: str) -> list[dict] | str:
    """Apply each landing (file, landing time) in order; returns rows or 'conflict'."""
    batches: dict = {}
    for r in rows:
        batches.setdefault((r["landed_at"], r["file_name"]), []).append(r)
    state: list[dict] | None = None
    for _, batch in sorted(batches.items()):
        if state is None:
            state = list(batch)
            continue
        stored = {r[key] for r in state if r[key] is not None}
        counts = Counter(r[key] for r in batch if r[key] is not None)
        if mode == "upsert":
            if any(counts[k] >= 2 for k in stored):
                return "conflict"
            single = {r[key]: r for r in batch if r[key] is not None}
            state = [single.get(r[key], r) if r[key] is not None else r for r in state]
        state += [r for r in batch if r[key] is None or r[key] not in stored]
    return state or []


CASES = [(jobs.incremental_brands, BRANDS, "brands"), (jobs.incremental_products, PRODUCTS, "products"),
         (jobs.incremental_customers, CUSTOMERS, "customers"),
         (jobs.incremental_calendar, CALENDAR, "calendar")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, spec, landing", CASES, ids=[c[2] for c in CASES])
def test_incremental_job_equals_file_by_file(spark, data_root, scale, job, spec, landing):
    folder = f"{data_root}/{scale}"
    rows = pq.read_table(f"{folder}/{landing}.parquet").to_pylist()
    expected = file_by_file(rows, spec.key[0], spec.mode)
    data = spec.entity.columns
    if expected == "conflict":
        with pytest.raises(BatchConflict):
            job(spark, folder)
        return
    got = job(spark, folder)
    assert got.columns == spec.columns
    fixed = data + [spec.file_as]
    want = Counter(tuple(r[c] for c in data) + (r["file_name"],) for r in expected)
    have = Counter(tuple(r) for r in got.select(*fixed).collect())
    assert have == want
