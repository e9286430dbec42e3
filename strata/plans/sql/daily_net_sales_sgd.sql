-- daily_net_sales_sgd: reference result over the landing tables (DuckDB dialect).
SELECT transaction_date, count(*) AS lines, count(DISTINCT transaction_id) AS orders,
       CAST(sum(net_amount_sgd) AS BIGINT) AS net_sgd, CAST(sum(gross_amount) AS DOUBLE) AS gross
FROM gold_fact_order_items GROUP BY transaction_date
