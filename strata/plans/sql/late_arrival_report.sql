-- late_arrival_report: reference result over the landing tables (DuckDB dialect).
SELECT CAST(date_trunc('month', landed_at) AS DATE) AS landing_month, count(*) AS rows,
       count(*) FILTER (WHERE delay_us > 7 * 86400000000) AS late_rows,
       CAST(floor(max(delay_us) / 86400000000.0) AS BIGINT) AS max_delay_days
FROM (SELECT landed_at,
             epoch_us(landed_at) - epoch_us(coalesce(try_strptime(order_ts, '%Y-%m-%d %H:%M:%S'),
                                                     try_strptime(order_ts, '%d-%m-%Y %H:%M'))) AS delay_us
      FROM order_items)
WHERE delay_us IS NOT NULL GROUP BY 1
