-- bronze_customers without its load and processing times, which no input fixes (DuckDB dialect).
SELECT customer_id, phone, country_code, country, state, file_name FROM customers
