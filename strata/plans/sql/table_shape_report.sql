-- table_shape_report: reference result over the landing tables (DuckDB dialect).
SELECT 'brz_brands' AS table_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM brands
UNION ALL
SELECT 'brz_category' AS table_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count FROM category
UNION ALL
SELECT 'brz_products' AS table_name, count(*) AS row_count, CAST(14 AS INTEGER) AS column_count FROM products
UNION ALL
SELECT 'brz_customers' AS table_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count FROM customers
UNION ALL
SELECT 'brz_calendar' AS table_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count FROM calendar
UNION ALL
SELECT 'brz_order_items' AS table_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count FROM order_items
