-- weekend_weekday_sales: reference result over the landing tables (DuckDB dialect).
SELECT year, is_weekend, count(*) AS lines, count(DISTINCT transaction_date) AS days,
       CAST(sum(net_amount_sgd) AS BIGINT) AS net_sgd,
       CAST(avg(net_amount_sgd) AS DOUBLE) AS avg_net_sgd_per_line
FROM transactions_denorm GROUP BY year, is_weekend
