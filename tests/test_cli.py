"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from strata.__main__ import job_names, main


def test_job_names_cover_reports_and_loads():
    names = job_names()
    assert {"star_schema_refresh", "daily_net_sales_sgd", "incremental_customers"} <= set(names)
    assert all(not n.startswith("_") for n in names)


def test_main_writes_result(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/channel_sales"
    main(["net_sales_sgd_by_channel", f"{data_root}/sf0.001", "--show", "0", "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["channel", "lines", "net_sgd", "null_sgd_lines"]
    assert written.count() > 0
