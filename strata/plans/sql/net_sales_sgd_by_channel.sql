-- net_sales_sgd_by_channel: reference result over the landing tables (DuckDB dialect).
SELECT channel, count(*) AS lines, CAST(sum(net_amount_sgd) AS BIGINT) AS net_sgd,
       count(*) FILTER (WHERE net_amount_sgd IS NULL) AS null_sgd_lines
FROM gold_fact_order_items GROUP BY channel
