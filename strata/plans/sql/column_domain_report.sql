-- column_domain_report: reference result over the landing tables (DuckDB dialect).
SELECT 'brands.category_code' AS column_name, 'bronze' AS stage, category_code AS value, count(*) AS rows FROM brands GROUP BY category_code
UNION ALL
SELECT 'brands.category_code', 'silver', category_code, count(*) FROM silver_brands GROUP BY category_code
UNION ALL
SELECT 'products.material' AS column_name, 'bronze' AS stage, material AS value, count(*) AS rows FROM products GROUP BY material
UNION ALL
SELECT 'products.material', 'silver', material, count(*) FROM silver_products GROUP BY material
UNION ALL
SELECT 'products.category_code' AS column_name, 'bronze' AS stage, category_code AS value, count(*) AS rows FROM products GROUP BY category_code
UNION ALL
SELECT 'products.category_code', 'silver', category_code, count(*) FROM silver_products GROUP BY category_code
UNION ALL
SELECT 'order_items.channel' AS column_name, 'bronze' AS stage, channel AS value, count(*) AS rows FROM order_items GROUP BY channel
UNION ALL
SELECT 'order_items.channel', 'silver', channel, count(*) FROM silver_order_items GROUP BY channel
UNION ALL
SELECT 'order_items.unit_price_currency' AS column_name, 'bronze' AS stage, unit_price_currency AS value, count(*) AS rows FROM order_items GROUP BY unit_price_currency
UNION ALL
SELECT 'order_items.unit_price_currency', 'silver', unit_price_currency, count(*) FROM silver_order_items GROUP BY unit_price_currency
