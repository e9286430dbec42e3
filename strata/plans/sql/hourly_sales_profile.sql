-- hourly_sales_profile: reference result over the landing tables (DuckDB dialect).
SELECT hour_of_day, channel, count(*) AS lines, CAST(sum(net_amount_sgd) AS BIGINT) AS net_sgd
FROM transactions_denorm GROUP BY hour_of_day, channel
