-- order_level_totals: reference result over the landing tables (DuckDB dialect).
SELECT transaction_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(gross_amount) AS DOUBLE) AS gross, CAST(sum(discount_amount) AS BIGINT) AS discount,
       CAST(sum(net_amount_sgd) AS BIGINT) AS net_sgd, min(channel) AS channel
FROM gold_fact_order_items WHERE transaction_id IS NOT NULL GROUP BY transaction_id
