-- coupon_usage_by_channel: reference result over the landing tables (DuckDB dialect).
SELECT channel, coupon_code, count(*) AS lines, count(DISTINCT transaction_id) AS orders,
       CAST(sum(discount_amount) AS BIGINT) AS discount_total
FROM gold_fact_order_items WHERE coupon_flag = 1 GROUP BY channel, coupon_code
