-- customer_cohort_retention: reference result over the landing tables (DuckDB dialect).
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS m FROM gold_fact_order_items
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(m) AS c FROM active GROUP BY customer_id),
sizes AS (SELECT c, count(*) AS n FROM cohorts GROUP BY c)
SELECT CAST(c AS DATE) AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(n) AS cohort_size, count(*) / any_value(n) AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (c) GROUP BY c, m
