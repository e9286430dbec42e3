-- fact_reconciliation: reference result over the landing tables (DuckDB dialect).
SELECT (SELECT count(*) FROM order_items) AS bronze_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, item_seq FROM order_items)) AS distinct_raw_keys,
       (SELECT count(*) FROM silver_order_items) AS silver_rows,
       (SELECT count(*) FROM gold_fact_order_items) AS gold_rows,
       (SELECT count(*) FROM transactions_denorm) AS view_rows
