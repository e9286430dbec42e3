-- customer_rfm_scores: reference result over the landing tables (DuckDB dialect).
WITH activity AS (
  SELECT customer_id, max(transaction_date) AS latest, count(DISTINCT transaction_id) AS orders,
         CAST(coalesce(sum(net_amount_sgd), 0) AS BIGINT) AS net_sgd
  FROM gold_fact_order_items WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, CAST(max(latest) OVER () - latest AS INTEGER) AS days_since, orders, net_sgd,
       CAST(1 + 5 * (rank() OVER (ORDER BY latest) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY net_sgd) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM activity
