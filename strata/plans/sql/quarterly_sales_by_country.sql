-- quarterly_sales_by_country: reference result over the landing tables (DuckDB dialect).
SELECT quarter, country, count(*) AS lines, CAST(sum(net_amount_sgd) AS BIGINT) AS net_sgd
FROM transactions_denorm GROUP BY quarter, country
