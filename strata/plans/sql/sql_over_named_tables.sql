-- sql_over_named_tables: reference result over the landing tables (DuckDB dialect).
SELECT DISTINCT b.brand_name, b.brand_code, c.category_name, c.category_code,
       (SELECT count(*) FROM silver_products p WHERE p.brand_code = b.brand_code) AS products
FROM silver_brands b JOIN silver_category c ON b.category_code = c.category_code
