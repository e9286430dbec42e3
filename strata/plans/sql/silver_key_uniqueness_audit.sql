-- silver_key_uniqueness_audit: reference result over the landing tables (DuckDB dialect).
WITH keys AS (
  SELECT 'slv_brands' AS t, brand_code AS k FROM silver_brands
  UNION ALL SELECT 'slv_category', category_code FROM silver_category
  UNION ALL SELECT 'slv_products', product_id FROM silver_products
  UNION ALL SELECT 'slv_customers', customer_id FROM silver_customers
  UNION ALL SELECT 'slv_calendar', CAST(date AS VARCHAR) FROM silver_calendar),
dups AS (SELECT t, k, count(*) AS n FROM keys GROUP BY t, k HAVING count(*) > 1),
item_dups AS (
  SELECT CASE WHEN order_id IS NULL AND item_seq IS NULL THEN NULL
              ELSE coalesce(order_id, '') || '|' || coalesce(CAST(item_seq AS VARCHAR), '') END AS k,
         count(*) AS n
  FROM silver_order_items GROUP BY order_id, item_seq HAVING count(*) > 1),
all_dups AS (SELECT t, k, n FROM dups UNION ALL SELECT 'slv_order_items', k, n FROM item_dups)
SELECT t AS table_name, k AS key_value, n AS occurrences, false AS is_unique FROM all_dups
UNION ALL
SELECT name, CAST(NULL AS VARCHAR), CAST(0 AS BIGINT), true
FROM (VALUES ('slv_brands'), ('slv_category'), ('slv_products'), ('slv_customers'),
             ('slv_calendar'), ('slv_order_items')) v(name)
WHERE name NOT IN (SELECT t FROM all_dups)
