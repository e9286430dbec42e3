-- monthly_sales_by_region: reference result over the landing tables (DuckDB dialect).
SELECT CAST(date_trunc('month', f.transaction_date) AS DATE) AS month, c.region,
       count(*) AS lines, count(DISTINCT f.customer_id) AS customers,
       CAST(sum(f.net_amount_sgd) AS BIGINT) AS net_sgd
FROM gold_fact_order_items f JOIN gold_dim_customers c ON f.customer_id = c.customer_id
GROUP BY 1, 2
