-- raw_key_uniqueness_audit: reference result over the landing tables (DuckDB dialect).
WITH keys AS (
  SELECT 'brands' AS t, brand_code AS k FROM brands
  UNION ALL SELECT 'category', category_code FROM category
  UNION ALL SELECT 'products', product_id FROM products
  UNION ALL SELECT 'customers', customer_id FROM customers
  UNION ALL SELECT 'calendar', date FROM calendar),
dups AS (SELECT t, k, count(*) AS n FROM keys GROUP BY t, k HAVING count(*) > 1)
SELECT t AS table_name, k AS key_value, n AS occurrences, false AS is_unique FROM dups
UNION ALL
SELECT name, CAST(NULL AS VARCHAR), CAST(0 AS BIGINT), true
FROM (VALUES ('brands'), ('category'), ('products'), ('customers'), ('calendar')) v(name)
WHERE name NOT IN (SELECT t FROM dups)
