"""Merge change audit against a Python replay; gold table schemas."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from strata.plans import jobs

from test_incremental_landings import file_by_file


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_change_audit(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = pq.read_table(f"{folder}/brands.parquet").to_pylist()
    last = max({(r["landed_at"], r["file_name"]) for r in rows})
    before = file_by_file([r for r in rows if (r["landed_at"], r["file_name"]) != last],
                          "brand_code", "upsert")
    after = file_by_file(rows, "brand_code", "upsert")
    assert before != "conflict" and after != "conflict"
    prior = {}
    for r in before:
        if r["brand_code"] is not None:
            prior[r["brand_code"]] = max(prior.get(r["brand_code"], ""), r["file_name"])
    touched = {r["brand_code"] for r in rows if (r["landed_at"], r["file_name"]) == last}
    expected = Counter()
    for r in after:
        code = r["brand_code"]
        if code is None or code not in prior:
            change = "inserted"
        elif code in touched:
            change = "updated"
        else:
            change = "untouched"
        expected[(code, r["brand_name"], change, prior.get(code) if change != "inserted" else None,
                   r["file_name"])] += 1
    got = Counter(tuple(r) for r in jobs.merge_change_audit(spark, folder).collect())
    assert got == expected


GOLD_COLUMNS = {
    "gld_dim_date": "date_id int, date date, year int, month_name string, day_name string, "
                    "is_weekend int, quarter string, week string, _ingested_at timestamp, "
                    "_source_file string",
    "gld_dim_customers": "country string, state string, customer_id string, phone string, "
                         "country_code string, file_name string, ingest_timestamp timestamp, "
                         "region string",
    "gld_fact_order_items": "date_id int, transaction_date date, transaction_ts timestamp, "
                            "transaction_id string, customer_id string, seq_no int, "
                            "product_id string, channel string, coupon_code string, "
                            "coupon_flag int, unit_price_currency string, quantity int, "
                            "unit_price double, gross_amount double, discount_percent double, "
                            "discount_amount bigint, tax_amount double, net_amount double, "
                            "net_amount_sgd bigint",
}


def test_gold_schema_report(spark, data_root):
    rows = jobs.gold_schema_report(spark, f"{data_root}/sf0.001").collect()
    by_table: dict = {}
    for r in sorted(rows, key=lambda r: (r.table_name, r.position)):
        by_table.setdefault(r.table_name, []).append(f"{r.column_name} {r.data_type}")
    for table, spec in GOLD_COLUMNS.items():
        assert ", ".join(by_table[table]) == spec
    assert len(by_table["fact_transactions_denorm"]) == 36
    assert len(by_table["gld_dim_products"]) == 16
