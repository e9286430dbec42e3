"""Incremental loads: resume by commit log, conflicts leave the table as it was."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.operators.merge import BatchConflict
from strata.plans.incremental import BRANDS, CALENDAR, IncrementalLoad

BRAND_LANDING = "brand_code string, brand_name string, category_code string, " \
                "file_name string, landed_at timestamp_ntz"


def landing(spark, files):
    rows = []
    for i, (name, lines) in enumerate(files):
        for code, brand in lines:
            rows.append((code, brand, "GRCY", name, dt.datetime(2024, 1, 1 + i)))
    return spark.createDataFrame(rows, BRAND_LANDING)


def stored(load):
    return sorted(((r.brand_code, r.brand_name, r._source_file) for r in load.table().collect()),
                  key=repr)


def test_files_apply_once_in_arrival_order(spark, scratch_dir):
    load = IncrementalLoad(spark, BRANDS, "inc_a.brands", f"{scratch_dir}/brands")
    first = [("f1.csv", [("A", "Alpha"), ("B", "Beta"), (None, "Nameless")])]
    report = load.run(landing(spark, first))
    assert report.files_applied == 1
    both = first + [("f2.csv", [("B", "Beta 2"), ("C", "Gamma")])]
    assert load.run(landing(spark, both)).files_applied == 1
    assert load.run(landing(spark, both)).files_applied == 0
    assert stored(load) == sorted([("A", "Alpha", "f1.csv"), ("B", "Beta 2", "f2.csv"),
                                   ("C", "Gamma", "f2.csv"), (None, "Nameless", "f1.csv")],
                                  key=repr)
    # A new load object over the same location resumes from the commit log.
    again = IncrementalLoad(spark, BRANDS, "inc_a.brands", f"{scratch_dir}/brands")
    assert again.run(landing(spark, both)).files_applied == 0


def test_conflicting_file_is_not_applied(spark, scratch_dir):
    load = IncrementalLoad(spark, BRANDS, "inc_b.brands", f"{scratch_dir}/brands")
    files = [("f1.csv", [("A", "Alpha")]), ("f2.csv", [("B", "Beta")]),
             ("f3.csv", [("A", "One"), ("A", "Two")]), ("f4.csv", [("C", "Gamma")])]
    with pytest.raises(BatchConflict):
        load.run(landing(spark, files))
    assert stored(load) == [("A", "Alpha", "f1.csv"), ("B", "Beta", "f2.csv")]
    with pytest.raises(BatchConflict):
        load.run(landing(spark, files))
    assert stored(load) == [("A", "Alpha", "f1.csv"), ("B", "Beta", "f2.csv")]


def test_insert_only_calendar(spark, scratch_dir):
    rows = [("01-01-2024", 2024, "Monday", 1, 1, "c1.csv", dt.datetime(2024, 1, 1)),
            ("01-01-2024", 2024, "Monday", 1, 1, "c1.csv", dt.datetime(2024, 1, 1)),
            (None, 2024, "Monday", 1, 1, "c1.csv", dt.datetime(2024, 1, 1)),
            ("01-01-2024", 2024, "MONDAY", 1, 1, "c2.csv", dt.datetime(2024, 2, 1)),
            ("02-01-2024", 2024, "Tuesday", 1, 1, "c2.csv", dt.datetime(2024, 2, 1)),
            (None, 2024, "Tuesday", 1, 1, "c2.csv", dt.datetime(2024, 2, 1))]
    df = spark.createDataFrame(rows, "date string, year int, day_name string, quarter int, "
                                     "week_of_year int, file_name string, landed_at timestamp_ntz")
    load = IncrementalLoad(spark, CALENDAR, "inc_c.calendar", f"{scratch_dir}/calendar")
    load.run(df)
    got = sorted(((r.date, r.day_name, r._source_file) for r in load.table().collect()), key=repr)
    assert got == sorted([("01-01-2024", "Monday", "c1.csv"), ("01-01-2024", "Monday", "c1.csv"),
                          (None, "Monday", "c1.csv"), ("02-01-2024", "Tuesday", "c2.csv"),
                          (None, "Tuesday", "c2.csv")], key=repr)
    assert load.table().columns == ["date", "year", "day_name", "quarter", "week_of_year",
                                    "_source_file", "_ingested_at"]
