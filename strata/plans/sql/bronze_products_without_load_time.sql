-- bronze_products without its load and processing times, which no input fixes (DuckDB dialect).
SELECT product_id, sku, category_code, brand_code, color, size, material, weight_grams, length_cm, width_cm, height_cm, rating_count, file_name FROM products
