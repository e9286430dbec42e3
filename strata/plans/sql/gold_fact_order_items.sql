-- gold_fact_order_items: reference result over the landing tables (DuckDB dialect).
SELECT * FROM gold_fact_order_items
