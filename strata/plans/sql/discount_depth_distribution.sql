-- discount_depth_distribution: reference result over the landing tables (DuckDB dialect).
SELECT CAST(floor(discount_percent / 10.0) * 10 AS INTEGER) AS band, count(*) AS lines,
       CAST(sum(discount_amount) AS BIGINT) AS discount_total, CAST(sum(gross_amount) AS DOUBLE) AS gross
FROM gold_fact_order_items GROUP BY 1
