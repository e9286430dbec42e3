-- customers_missing_id: reference result over the landing tables (DuckDB dialect).
SELECT phone, country_code, country, state, file_name FROM customers WHERE customer_id IS NULL
