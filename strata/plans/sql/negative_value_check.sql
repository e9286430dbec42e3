-- negative_value_check: reference result over the landing tables (DuckDB dialect).
SELECT 'products.rating_count' AS check_name,
       (SELECT count(*) FILTER (WHERE rating_count < 0) FROM products) AS negatives_bronze,
       (SELECT count(*) FILTER (WHERE rating_count IS NULL) FROM products) AS nulls_bronze,
       (SELECT count(*) FILTER (WHERE rating_count < 0) FROM silver_products) AS negatives_silver
UNION ALL
SELECT 'calendar.week_of_year',
       (SELECT count(*) FILTER (WHERE week_of_year < 0) FROM calendar),
       (SELECT count(*) FILTER (WHERE week_of_year IS NULL) FROM calendar),
       (SELECT count(*) FILTER (WHERE starts_with(week, 'Week-')) FROM silver_calendar)
