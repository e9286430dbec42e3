-- cleaning_row_counts: reference result over the landing tables (DuckDB dialect).
WITH c AS (
  SELECT 'customers_drop_null_id' AS step, (SELECT count(*) FROM customers) AS b,
         (SELECT count(*) FROM silver_customers) AS a
  UNION ALL SELECT 'calendar_dedupe_date', (SELECT count(*) FROM calendar),
         (SELECT count(*) FROM silver_calendar)
  UNION ALL SELECT 'category_dedupe_code', (SELECT count(*) FROM category),
         (SELECT count(*) FROM silver_category)
  UNION ALL SELECT 'order_items_dedupe_key', (SELECT count(*) FROM order_items),
         (SELECT count(*) FROM silver_order_items))
SELECT step, b AS rows_before, a AS rows_after, b - a AS rows_removed FROM c
