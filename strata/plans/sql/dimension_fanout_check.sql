-- dimension_fanout_check: reference result over the landing tables (DuckDB dialect).
SELECT 'gld_dim_date' AS dimension, CAST(d.k AS VARCHAR) AS key_value, d.n AS dim_rows,
       coalesce(f.n, 0) AS fact_rows, coalesce(f.n, 0) * (d.n - 1) AS extra_view_rows
FROM (SELECT date_id AS k, count(*) AS n FROM gold_dim_date WHERE date_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d
LEFT JOIN (SELECT date_id AS k, count(*) AS n FROM gold_fact_order_items WHERE date_id IS NOT NULL GROUP BY 1) f
  ON d.k = f.k
UNION ALL
SELECT 'gld_dim_products' AS dimension, CAST(d.k AS VARCHAR) AS key_value, d.n AS dim_rows,
       coalesce(f.n, 0) AS fact_rows, coalesce(f.n, 0) * (d.n - 1) AS extra_view_rows
FROM (SELECT product_id AS k, count(*) AS n FROM gold_dim_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d
LEFT JOIN (SELECT product_id AS k, count(*) AS n FROM gold_fact_order_items WHERE product_id IS NOT NULL GROUP BY 1) f
  ON d.k = f.k
UNION ALL
SELECT 'gld_dim_customers' AS dimension, CAST(d.k AS VARCHAR) AS key_value, d.n AS dim_rows,
       coalesce(f.n, 0) AS fact_rows, coalesce(f.n, 0) * (d.n - 1) AS extra_view_rows
FROM (SELECT customer_id AS k, count(*) AS n FROM gold_dim_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d
LEFT JOIN (SELECT customer_id AS k, count(*) AS n FROM gold_fact_order_items WHERE customer_id IS NOT NULL GROUP BY 1) f
  ON d.k = f.k
