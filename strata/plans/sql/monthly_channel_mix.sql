-- monthly_channel_mix: reference result over the landing tables (DuckDB dialect).
WITH m AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, channel, count(*) AS lines,
         CAST(sum(net_amount_sgd) AS BIGINT) AS net_sgd
  FROM gold_fact_order_items
  WHERE net_amount_sgd IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY 1, 2)
SELECT month, channel, lines, net_sgd,
       CASE WHEN sum(net_sgd) OVER (PARTITION BY month) <> 0
            THEN CAST(net_sgd AS DOUBLE) / sum(net_sgd) OVER (PARTITION BY month) END AS share
FROM m
