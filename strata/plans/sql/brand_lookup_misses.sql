-- brand_lookup_misses: reference result over the landing tables (DuckDB dialect).
SELECT brand_code, count(*) AS products,
       EXISTS (SELECT 1 FROM silver_brands b WHERE b.brand_code = p.brand_code) AS known_brand
FROM gold_dim_products p WHERE NOT matched GROUP BY brand_code
