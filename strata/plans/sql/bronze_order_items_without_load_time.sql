-- bronze_order_items without its load and processing times, which no input fixes (DuckDB dialect).
SELECT dt, order_ts, customer_id, order_id, item_seq, product_id, quantity, unit_price_currency, unit_price, discount_pct, tax_amount, channel, coupon_code, file_name FROM order_items
