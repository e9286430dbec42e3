-- bronze_category without its load and processing times, which no input fixes (DuckDB dialect).
SELECT category_code, category_name, file_name AS _source_file FROM category
