-- gold_dim_customers without its load and processing times, which no input fixes (DuckDB dialect).
SELECT * FROM gold_dim_customers
