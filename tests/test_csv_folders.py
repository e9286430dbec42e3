"""CSV folders with differing headers and with malformed lines."""

import datetime
from pathlib import Path

from pyspark.sql import types as T

from strata.plans import jobs, specs
from strata.plans.reports import discount_depth_distribution, monthly_prices
from strata.sources.inference import read_csv_inferred
from strata.sources.landing import read_landing_lines
from strata.sources.tables import Layout


def test_values_follow_their_files_headers(spark, scratch_dir):
    files = {"1.csv": "day,ticker,volume\n2024-01-02,AA,5\n2024-01-03,BB,\n", "2.csv": "volume,ticker,day\n7,AA,2024-01-04\n",
             "3.csv": 'ticker,note,day\nCC,"a, ""b""",2024-01-05\n', "4.csv": "volume,ticker,day\n", "5.csv": ""}
    for name, text in files.items():
        Path(scratch_dir, name).write_text(text)
    frame = read_csv_inferred(spark, scratch_dir, root=scratch_dir)
    assert frame.dtypes == [("day", "date"), ("ticker", "string"), ("volume", "int"), ("note", "string"), ("file_name", "string")]
    day = datetime.date
    assert {tuple(r) for r in frame.collect()} == {
        (day(2024, 1, 2), "AA", 5, None, "1.csv"), (day(2024, 1, 3), "BB", None, None, "1.csv"),
        (day(2024, 1, 4), "AA", 7, None, "2.csv"), (day(2024, 1, 5), "CC", None, 'a, "b"', "3.csv")}


def test_malformed_lines_keep_their_text(spark, scratch_dir):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    lines = ['a,b,c', '"x","",', '"1","2"', '"two\nlines, \\ here","q ""q""","z"', '"1","2","3","x"', ',,']
    Path(scratch_dir, "f.csv").write_text("\n".join(lines) + "\n")
    found = {tuple(r)[:5] for r in read_landing_lines(spark, scratch_dir, schema, root=scratch_dir).collect()}
    assert found == {("x", "", None, None, "f.csv"), ("1", "2", None, '"1","2"', "f.csv"),
                     ("two\nlines, \\ here", 'q "q"', "z", None, "f.csv"),
                     ("1", "2", "3", '"1","2","3","x"', "f.csv"), (None, None, None, None, "f.csv")}


def test_one_fractional_volume_or_absurd_discount_stops_no_report(spark):
    quotes = spark.createDataFrame([("2024-01-02", "A", "1", "2", "1.5", v) for v in ("1200.0", "3.5", "NA", "7")],
                                   "trade_date string, ticker string, low string, high string, close string, volume string")
    assert monthly_prices(quotes).first()["volume"] == 1207
    fact = spark.createDataFrame([(99999999999.0, 1, 2.0), (15.0, 1, 2.0), (1e30, 1, 2.0)],
                                 "discount_percent double, discount_amount long, gross_amount double")
    assert {(r["band"], r["lines"]) for r in discount_depth_distribution(fact).collect()} == {(None, 2), (10, 1)}


def test_lines_are_not_shuffled_to_meet_their_landing_log(spark, scratch_dir, monkeypatch):
    names = specs.ORDER_ITEMS.schema.fieldNames()
    folder = Path(scratch_dir, "files", "landing=a")
    folder.mkdir(parents=True)
    Path(folder, "1.csv").write_text("\n".join([",".join(names), ",".join(names), "cut,short"]) + "\n")
    # Ten million rows before they are counted as distinct, so its size is not known beforehand.
    log = spark.range(10_000_000).selectExpr(
        "'landing=a' AS folder", "'first.csv' AS file_name", "TIMESTAMP_NTZ '2024-01-02 00:00:00' AS landed_at").distinct()
    plans = []
    store = jobs.overwrite_table

    def noted(df, layout, layer, table, **options):
        plans.append((table, df._jdf.queryExecution().executedPlan().toString()))
        return store(df, layout, layer, table, **options)

    monkeypatch.setattr(jobs, "overwrite_table", noted)
    landed = jobs.land_order_items_csv(spark, f"{scratch_dir}/files", log, Layout(root=scratch_dir, prefix="log_"))
    assert {(r["order_id"], r["file_name"], r["raw_line"]) for r in landed.collect()} == {
        ("order_id", "first.csv", None), (None, "first.csv", "cut,short")}
    lines = [plan for table, plan in plans if not table.endswith("_log")]
    assert len(lines) == 2 and all("BroadcastHashJoin" in p and "hashpartitioning" not in p for p in lines)
