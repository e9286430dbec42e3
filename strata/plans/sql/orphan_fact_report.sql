-- orphan_fact_report: reference result over the landing tables (DuckDB dialect).
SELECT * FROM (
  SELECT f.transaction_id, f.seq_no, f.date_id, f.product_id, f.customer_id,
         NOT EXISTS (SELECT 1 FROM gold_dim_date d WHERE d.date_id = f.date_id) AS missing_date,
         NOT EXISTS (SELECT 1 FROM gold_dim_products p WHERE p.product_id = f.product_id) AS missing_product,
         NOT EXISTS (SELECT 1 FROM gold_dim_customers c WHERE c.customer_id = f.customer_id) AS missing_customer
  FROM gold_fact_order_items f)
WHERE missing_date OR missing_product OR missing_customer
