"""Physical plans: no cross joins, no Python UDFs, scans read only needed columns."""

from __future__ import annotations

import pytest

from strata.plans import jobs

READ_ONLY_JOBS = [
    "net_sales_sgd_by_channel", "daily_net_sales_sgd", "monthly_sales_by_region",
    "sales_by_brand_category", "coupon_usage_by_channel", "weekend_weekday_sales",
    "hourly_sales_profile", "top_products_by_month", "currency_mix", "customer_spend_summary",
    "order_level_totals", "quarterly_sales_by_country", "discount_depth_distribution",
    "raw_key_uniqueness_audit", "fact_reconciliation", "order_items_parse_failures",
    "orphan_fact_report", "dimension_fanout_check", "region_lookup_misses",
    "brand_lookup_misses", "late_arrival_report", "net_amount_inr", "table_shape_report",
    "column_null_counts", "duplicate_key_report", "column_domain_report", "fact_preview",
    "cleaning_row_counts", "customers_missing_id", "negative_value_check",
    "silver_key_uniqueness_audit", "approx_distinct_customers_daily",
    "approx_column_cardinality", "approx_net_amount_quantiles", "merge_change_audit",
    "landing_file_audit", "monthly_channel_mix",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cross_join_or_python(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in text, op


def test_report_scan_is_pruned(spark, data_root):
    """A report over gold customers reads only the customer columns it needs."""
    text = plan(jobs.region_lookup_misses(spark, f"{data_root}/sf0.001"))
    scans = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "customers" in ln]
    assert scans
    assert all("phone" not in ln and "landed_at" not in ln for ln in scans)
