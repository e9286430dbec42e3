-- customer_spend_summary: reference result over the landing tables (DuckDB dialect).
SELECT customer_id, count(DISTINCT transaction_id) AS orders, count(*) AS lines,
       CAST(sum(net_amount_sgd) AS BIGINT) AS net_sgd, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date
FROM gold_fact_order_items WHERE customer_id IS NOT NULL GROUP BY customer_id
