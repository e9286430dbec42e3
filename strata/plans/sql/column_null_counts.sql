-- column_null_counts: reference result over the landing tables (DuckDB dialect).
-- The load-time column is stamped on every row, so it never holds NULL.
SELECT 'brz_brands' AS table_name, 'brand_code' AS column_name, count(*) FILTER (WHERE brand_code IS NULL) AS null_count, count(*) AS row_count FROM brands
UNION ALL
SELECT 'brz_brands' AS table_name, 'brand_name' AS column_name, count(*) FILTER (WHERE brand_name IS NULL) AS null_count, count(*) AS row_count FROM brands
UNION ALL
SELECT 'brz_brands' AS table_name, 'category_code' AS column_name, count(*) FILTER (WHERE category_code IS NULL) AS null_count, count(*) AS row_count FROM brands
UNION ALL
SELECT 'brz_brands', '_source_file', count(*) FILTER (WHERE file_name IS NULL), count(*) FROM brands
UNION ALL
SELECT 'brz_brands', 'ingested_at', CAST(0 AS BIGINT), count(*) FROM brands
UNION ALL
SELECT 'brz_category' AS table_name, 'category_code' AS column_name, count(*) FILTER (WHERE category_code IS NULL) AS null_count, count(*) AS row_count FROM category
UNION ALL
SELECT 'brz_category' AS table_name, 'category_name' AS column_name, count(*) FILTER (WHERE category_name IS NULL) AS null_count, count(*) AS row_count FROM category
UNION ALL
SELECT 'brz_category', '_source_file', count(*) FILTER (WHERE file_name IS NULL), count(*) FROM category
UNION ALL
SELECT 'brz_category', '_ingested_at', CAST(0 AS BIGINT), count(*) FROM category
UNION ALL
SELECT 'brz_products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'brz_products' AS table_name, 'sku' AS column_name, count(*) FILTER (WHERE sku IS NULL) AS null_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'brz_products' AS table_name, 'category_code' AS column_name, count(*) FILTER (WHERE category_code IS NULL) AS null_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'brz_products' AS table_name, 'brand_code' AS column_name, count(*) FILTER (WHERE brand_code IS NULL) AS null_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'brz_products' AS table_name, 'color' AS column_name, count(*) FILTER (WHERE color IS NULL) AS null_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'brz_products' AS table_name, 'size' AS column_name, count(*) FILTER (WHERE size IS NULL) AS null_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'brz_products' AS table_name, 'material' AS column_name, count(*) FILTER (WHERE material IS NULL) AS null_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'brz_products' AS table_name, 'weight_grams' AS column_name, count(*) FILTER (WHERE weight_grams IS NULL) AS null_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'brz_products' AS table_name, 'length_cm' AS column_name, count(*) FILTER (WHERE length_cm IS NULL) AS null_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'brz_products' AS table_name, 'width_cm' AS column_name, count(*) FILTER (WHERE width_cm IS NULL) AS null_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'brz_products' AS table_name, 'height_cm' AS column_name, count(*) FILTER (WHERE height_cm IS NULL) AS null_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'brz_products' AS table_name, 'rating_count' AS column_name, count(*) FILTER (WHERE rating_count IS NULL) AS null_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'brz_products', 'file_name', count(*) FILTER (WHERE file_name IS NULL), count(*) FROM products
UNION ALL
SELECT 'brz_products', 'ingest_timestamp', CAST(0 AS BIGINT), count(*) FROM products
UNION ALL
SELECT 'brz_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(*) AS row_count FROM customers
UNION ALL
SELECT 'brz_customers' AS table_name, 'phone' AS column_name, count(*) FILTER (WHERE phone IS NULL) AS null_count, count(*) AS row_count FROM customers
UNION ALL
SELECT 'brz_customers' AS table_name, 'country_code' AS column_name, count(*) FILTER (WHERE country_code IS NULL) AS null_count, count(*) AS row_count FROM customers
UNION ALL
SELECT 'brz_customers' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_count, count(*) AS row_count FROM customers
UNION ALL
SELECT 'brz_customers' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS null_count, count(*) AS row_count FROM customers
UNION ALL
SELECT 'brz_customers', 'file_name', count(*) FILTER (WHERE file_name IS NULL), count(*) FROM customers
UNION ALL
SELECT 'brz_customers', 'ingest_timestamp', CAST(0 AS BIGINT), count(*) FROM customers
UNION ALL
SELECT 'brz_calendar' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count, count(*) AS row_count FROM calendar
UNION ALL
SELECT 'brz_calendar' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_count, count(*) AS row_count FROM calendar
UNION ALL
SELECT 'brz_calendar' AS table_name, 'day_name' AS column_name, count(*) FILTER (WHERE day_name IS NULL) AS null_count, count(*) AS row_count FROM calendar
UNION ALL
SELECT 'brz_calendar' AS table_name, 'quarter' AS column_name, count(*) FILTER (WHERE quarter IS NULL) AS null_count, count(*) AS row_count FROM calendar
UNION ALL
SELECT 'brz_calendar' AS table_name, 'week_of_year' AS column_name, count(*) FILTER (WHERE week_of_year IS NULL) AS null_count, count(*) AS row_count FROM calendar
UNION ALL
SELECT 'brz_calendar', '_source_file', count(*) FILTER (WHERE file_name IS NULL), count(*) FROM calendar
UNION ALL
SELECT 'brz_calendar', '_ingested_at', CAST(0 AS BIGINT), count(*) FROM calendar
UNION ALL
SELECT 'brz_order_items' AS table_name, 'dt' AS column_name, count(*) FILTER (WHERE dt IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items' AS table_name, 'order_ts' AS column_name, count(*) FILTER (WHERE order_ts IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items' AS table_name, 'item_seq' AS column_name, count(*) FILTER (WHERE item_seq IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items' AS table_name, 'unit_price_currency' AS column_name, count(*) FILTER (WHERE unit_price_currency IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items' AS table_name, 'discount_pct' AS column_name, count(*) FILTER (WHERE discount_pct IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items' AS table_name, 'tax_amount' AS column_name, count(*) FILTER (WHERE tax_amount IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items' AS table_name, 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items' AS table_name, 'coupon_code' AS column_name, count(*) FILTER (WHERE coupon_code IS NULL) AS null_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'brz_order_items', 'file_name', count(*) FILTER (WHERE file_name IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'brz_order_items', 'ingest_timestamp', CAST(0 AS BIGINT), count(*) FROM order_items
