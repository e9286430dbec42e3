-- sales_by_brand_category: reference result over the landing tables (DuckDB dialect).
SELECT category_name, brand_name, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(net_amount_sgd) AS BIGINT) AS net_sgd
FROM transactions_denorm GROUP BY category_name, brand_name
