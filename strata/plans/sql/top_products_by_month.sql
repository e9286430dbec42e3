-- top_products_by_month: reference result over the landing tables (DuckDB dialect).
SELECT month, CAST(rnk AS INTEGER) AS rank, product_id, net_sgd, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY net_sgd DESC, product_id ASC) AS rnk FROM (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, product_id,
           CAST(sum(net_amount_sgd) AS BIGINT) AS net_sgd, count(*) AS lines
    FROM transactions_denorm
    WHERE net_amount_sgd IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2))
WHERE rnk <= 10
