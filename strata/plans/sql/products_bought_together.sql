-- products_bought_together: reference result over the landing tables (DuckDB dialect).
WITH baskets AS (
  SELECT DISTINCT transaction_id AS o, product_id AS p FROM gold_fact_order_items
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
),
counts AS (SELECT p, count(*) AS n FROM baskets GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, any_value(ca.n) AS orders_a, any_value(cb.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM baskets) / (any_value(ca.n)::DOUBLE * any_value(cb.n)) AS lift
FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p JOIN counts ca ON ca.p = a.p JOIN counts cb ON cb.p = b.p
GROUP BY a.p, b.p
