"""Concurrent refreshes, changes between stored states, and table details."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.operators.merge import changed_keys
from strata.session import SCAN_BYTES
from strata.sources.snapshots import SnapshotTable
from strata.sources.tables import Layout, overwrite_table, table_details

FACT = "id string, line int, color string, amount bigint"


def test_two_writers_refresh_one_table(spark, scratch_dir):
    layout = Layout(root=scratch_dir, prefix="two_")
    frames = [spark.range(50).selectExpr("id", f"{i} AS writer") for i in range(12)]
    with ThreadPoolExecutor(4) as pool:
        names = list(pool.map(lambda df: overwrite_table(df, layout, "gold", "t"), frames))
    assert spark.table(names[0]).count() == 50
    store = SnapshotTable(spark, names[0], layout.location("gold", "t"))
    assert store.log().count() == 12
    assert store.read().select("writer").distinct().count() == 1


def test_changes_of_the_latest_refresh(spark, scratch_dir):
    layout = Layout(root=scratch_dir, prefix="chg_")
    first = [("a", 1, "red", 5), ("a", 1, "red", 5), ("b", 1, None, 2), ("c", None, "x", None), ("d", 1, "y", 7)]
    second = [("a", 1, "red", 5), ("b", 1, None, 2), ("c", None, "z", None), ("e", 2, None, 4)]
    for rows in (first, second):
        name = overwrite_table(spark.createDataFrame(rows, FACT), layout, "gold", "f")
    before, after = SnapshotTable(spark, name, layout.location("gold", "f")).last_two()
    found = {tuple(r) for r in changed_keys(before, after, ["id", "line"], "amount").collect()}
    assert found == {("a", 1, "changed", 2, 1, 10, 5), ("c", None, "changed", 1, 1, None, None),
                     ("d", 1, "removed", 1, 0, 7, None), ("e", 2, "added", 0, 1, None, 4)}
    overwrite_table(spark.createDataFrame(second, FACT), layout, "gold", "f")
    assert changed_keys(*SnapshotTable(spark, name, layout.location("gold", "f")).last_two(), ["id", "line"], "amount").isEmpty()


def test_details_follow_a_refresh(spark, scratch_dir):
    layout = Layout(root=scratch_dir, prefix="det_")
    for rows in ([("a", 1, None, 5)], [("a", 1, None, 5), ("b", None, None, -3), ("", 2, None, None)]):
        name = overwrite_table(spark.createDataFrame(rows, FACT), layout, "gold", "d")
        details = {r["column_name"]: r for r in table_details(spark, [name]).collect()}
        assert details["id"]["row_count"] == len(rows) and details["id"]["size_bytes"] > 0
    assert [tuple(details[c])[2:8] for c in ("id", "line", "color", "amount")] == [
        ("string", 3, 0, 3, None, None), ("int", 3, 1, 2, 1.0, 2.0), ("string", 3, 3, 0, None, None),
        ("bigint", 3, 1, 2, -3.0, 5.0)]


def test_states_are_compared_without_shuffling_whole_rows(spark):
    schema = "id string, color string, size string, amount bigint"
    # Made-up rows: a value that moved to the next column, and rows in another order.
    before = spark.createDataFrame([("a", None, "x", 1), ("b", "p", "q", 2), ("b", "q", "p", 2)], schema)
    after = spark.createDataFrame([("a", "x", None, 1), ("b", "q", "p", 2), ("b", "p", "q", 2)], schema)
    changes = changed_keys(before, after, ["id"], "amount")
    assert [tuple(r) for r in changes.collect()] == [("a", "changed", 1, 1, 1, 1)]
    exchanges = [line for line in changes._jdf.queryExecution().executedPlan().toString().splitlines()
                 if "Exchange hashpartitioning" in line]
    assert exchanges and all("color" not in line for line in exchanges)


def test_stored_tables_are_compressed_with_zstd(spark, scratch_dir):
    layout = Layout(root=scratch_dir, prefix="zst_")
    name = overwrite_table(spark.range(5).toDF("id"), layout, "gold", "z")
    assert all(path.endswith(".zstd.parquet") for path in spark.table(name).inputFiles())


def test_large_files_can_be_read_by_several_tasks(spark, scratch_dir):
    layout = Layout(root=scratch_dir, prefix="grp_")
    overwrite_table(spark.range(0, 4_000_000, 1, 1).select(F.rand(1).alias("x")), layout, "gold", "g")
    [file] = Path(layout.location("gold", "g")).glob("v*/*.parquet")
    footer = pq.ParquetFile(file).metadata
    sizes = [footer.row_group(i).total_byte_size for i in range(footer.num_row_groups)]
    assert sum(sizes) > SCAN_BYTES and max(sizes) <= SCAN_BYTES
