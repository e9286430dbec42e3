-- duplicate_key_report: reference result over the landing tables (DuckDB dialect).
SELECT order_id, item_seq, count(*) AS occurrences,
       count(DISTINCT struct_pack(dt, order_ts, customer_id, product_id, quantity, unit_price_currency, unit_price, discount_pct, tax_amount, channel, coupon_code)) AS distinct_payloads,
       count(DISTINCT file_name) AS files
FROM order_items GROUP BY order_id, item_seq HAVING count(*) > 1
