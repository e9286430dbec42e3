"""Order-item plans keep their tasks and shuffled rows small."""

from pyspark.sql import functions as F

from strata.plans import jobs, layers, quality, specs
from strata.plans.retail import warehouse_for


def landed_items(spark, rows):
    """Made-up order lines ``(order_id, item_seq, quantity, file_name, landed_at)``; other columns are NULL."""
    df = spark.createDataFrame(rows, "order_id string, item_seq string, quantity string, file_name string, landed_at string")
    missing = [F.lit(None).cast("string").alias(c) for c in specs.ORDER_ITEMS.columns if c not in df.columns]
    return df.select("*", *missing).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def test_ranked_lines_are_scanned_in_small_parts(spark, scratch_dir):
    path = f"{scratch_dir}/items"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        rows = [(str(i), "1", "2", "f", "2025-01-01") for i in range(8)]
        # Opening a file counts as 4 MB, so eight small files fill two parts of 16 MB.
        landed_items(spark, rows).repartition(8, "order_id").write.option("maxRecordsPerFile", 1).parquet(path)
        items = spark.read.parquet(path)
        assert spark.read.parquet(path).rdd.getNumPartitions() == 1
        assert layers.order_item_survivors(items).count() == 8
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 2
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_the_view_joins_the_narrowest_dimension_first():
    """Repeated products multiply lines, and customers add two columns: lines meet customers while few and narrow."""
    query = layers.transactions_denorm_sql("f", "d", "p", "c")
    assert query.index("JOIN c AS") < query.index("JOIN p AS") < query.index("JOIN d AS")


def test_only_rows_of_repeated_keys_are_compared_in_full(spark):
    rows = [("a", "1", "2", "f", "2025-01-01"), ("a", "1", "3", "g", "2025-01-02"), ("a", "2", "2", "f", "2025-01-01"),
            (None, "1", None, "f", "2025-01-01"), (None, "1", None, "f", "2025-01-01"), (None, None, "1", "f", "2025-01-01")]
    report = quality.duplicate_key_report(landed_items(spark, rows))
    assert {tuple(r) for r in report.collect()} == {("a", "1", 2, 2, 2), (None, "1", 2, 1, 1)}
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    # Distinct counts copy their rows (Expand); the semi join below has dropped single keys by then.
    assert plan.index("Expand") < plan.index("LeftSemi")


def test_the_log_of_landed_files_is_stored_before_it_meets_the_lines(spark, scratch_dir):
    rows = [("a", "1", "2", "f", "2025-01-01"), ("a", "1", "3", "g", "2025-01-02"), ("b", "1", "2", "f", "2025-01-01")]
    landed_items(spark, rows).write.parquet(f"{scratch_dir}/order_items.parquet")
    spark.createDataFrame([("SGD", 60.0)], "currency string, inr_rate double").write.parquet(f"{scratch_dir}/fx_rates.parquet")
    gold = jobs.order_items_to_gold(spark, scratch_dir)
    assert {tuple(r) for r in gold.select("transaction_id", "quantity").collect()} == {("a", 3), ("b", 2)}
    log = spark.table(warehouse_for(spark, scratch_dir).name("bronze", "brz_order_items_landing_log"))
    assert {(r["file_name"], str(r["landed_at"])[:10]) for r in log.collect()} == {("f", "2025-01-01"), ("g", "2025-01-02")}
