-- bronze_brands without its load and processing times, which no input fixes (DuckDB dialect).
SELECT brand_code, brand_name, category_code, file_name AS _source_file FROM brands
