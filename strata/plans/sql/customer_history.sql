-- customer_history: reference result over the landing tables (DuckDB dialect).
WITH states AS (
  SELECT * FROM customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY file_name DESC NULLS LAST,
    phone NULLS FIRST, country_code NULLS FIRST, country NULLS FIRST, state NULLS FIRST) = 1
),
compared AS (
  SELECT *, row_number() OVER w = 1
    OR phone IS DISTINCT FROM lag(phone) OVER w OR country_code IS DISTINCT FROM lag(country_code) OVER w
    OR country IS DISTINCT FROM lag(country) OVER w OR state IS DISTINCT FROM lag(state) OVER w AS starts
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at NULLS FIRST)
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, phone, country_code, country, state,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, row_number() OVER w = count(*) OVER (PARTITION BY customer_id) AS is_current
FROM compared WHERE starts WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at NULLS FIRST)
