-- region_lookup_misses: reference result over the landing tables (DuckDB dialect).
SELECT country, state, count(*) AS customers FROM gold_dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM region_map r WHERE r.country = c.country AND r.state = c.state)
GROUP BY country, state
