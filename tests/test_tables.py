"""Layer tables: full refresh, schema evolution, external tables and views."""

from __future__ import annotations

import pytest

from strata.sources.tables import Layout, create_external_table, overwrite_table, publish_view


def test_refresh_keeps_missing_columns_as_null(spark, scratch_dir):
    layout = Layout(root=scratch_dir, prefix="evo_")
    first = spark.createDataFrame([("p1", "red", 1)], "id string, color string, extra int")
    name = overwrite_table(first, layout, "bronze", "items")
    second = spark.createDataFrame([("p2", "blue")], "id string, color string")
    overwrite_table(second, layout, "bronze", "items")
    rows = spark.table(name).collect()
    assert spark.table(name).columns == ["id", "color", "extra"]
    assert [tuple(r) for r in rows] == [("p2", "blue", None)]


def test_refresh_rejects_changed_types(spark, scratch_dir):
    layout = Layout(root=scratch_dir, prefix="typ_")
    overwrite_table(spark.createDataFrame([(1,)], "v int"), layout, "bronze", "t")
    with pytest.raises(ValueError):
        overwrite_table(spark.createDataFrame([("x",)], "v string"), layout, "bronze", "t")


def test_rerun_replaces_rows(spark, scratch_dir):
    layout = Layout(root=scratch_dir, prefix="rr_")
    df = spark.createDataFrame([(1,), (2,)], "v int")
    name = overwrite_table(df, layout, "silver", "t")
    overwrite_table(df, layout, "silver", "t")
    assert sorted(r.v for r in spark.table(name).collect()) == [1, 2]


def test_external_table_is_created_once_outside_its_source(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "v int")
    with pytest.raises(ValueError):
        create_external_table(df, "ext_db.inside", f"{scratch_dir}/src/table",
                              source=f"{scratch_dir}/src")
    name = create_external_table(df, "ext_db.quotes", f"{scratch_dir}/tables/quotes",
                                 source=f"{scratch_dir}/src")
    assert spark.table(name).count() == 1
    with pytest.raises(ValueError):
        create_external_table(df, "ext_db.quotes", f"{scratch_dir}/tables/quotes2")


def test_view_reflects_current_table(spark, scratch_dir):
    layout = Layout(root=scratch_dir, prefix="vw_")
    name = overwrite_table(spark.createDataFrame([(1,)], "v int"), layout, "gold", "t")
    view = publish_view(spark, layout.name("gold", "v_t"), f"SELECT v * 10 AS w FROM {name}")
    assert [r.w for r in spark.table(view).collect()] == [10]
    overwrite_table(spark.createDataFrame([(2,)], "v int"), layout, "gold", "t")
    assert [r.w for r in spark.table(view).collect()] == [20]


def test_replace_table_as_replaces_schema(spark, scratch_dir):
    from strata.sources.tables import replace_table_as
    layout = Layout(root=scratch_dir, prefix="rta_")
    items = spark.createDataFrame([("p1", 2), ("p2", 3)], "id string, qty int")
    name = replace_table_as(spark, layout, "gold", "t", "SELECT id, qty * 10 AS units FROM items",
                            items=items)
    assert spark.table(name).columns == ["id", "units"]
    replace_table_as(spark, layout, "gold", "t", "SELECT id FROM items", items=items)
    assert spark.table(name).columns == ["id"]


def test_read_csv_inferred(spark, scratch_dir):
    import os

    from strata.sources.inference import read_csv_inferred
    os.makedirs(f"{scratch_dir}/quotes")
    with open(f"{scratch_dir}/quotes/q1.csv", "w") as f:
        f.write("day,ticker,close,volume\n2024-01-02,ABC,10.5,100\n2024-01-03,ABC,NA,\n")
    df = read_csv_inferred(spark, f"{scratch_dir}/quotes", root=scratch_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("day", "date"), ("ticker", "string"), ("close", "string"), ("volume", "int"),
        ("file_name", "string")]
    assert sorted(r.volume or 0 for r in df.collect()) == [0, 100]


def test_a_crash_between_log_and_catalog_loses_no_commit(spark, scratch_dir, monkeypatch):
    """The log append is the commit; the catalog may lag behind it after a crash."""
    from strata.sources.snapshots import SnapshotTable

    def table():
        return SnapshotTable(spark, "crash_after_log", f"{scratch_dir}/t")

    def rows(n):
        return spark.range(n).toDF("id")

    table().commit(rows(1))
    with monkeypatch.context() as patch:
        patch.setattr(SnapshotTable, "_register", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError):
            table().commit(rows(2))
    assert table().read().count() == 2
    assert table().commit(rows(3)) == 3
    assert [r["rows_written"] for r in table().log().orderBy("version").collect()] == [1, 2, 3]


def test_no_write_starts_after_a_failure():
    import time

    from strata.plans.jobs import _write_all

    started = []

    def fails():
        raise RuntimeError("first write failed")

    def writes():
        started.append(1)
        time.sleep(0.2)
        return "done"

    with pytest.raises(RuntimeError):
        _write_all([fails] + [writes] * 11, parallel=2)
    assert len(started) < 4
