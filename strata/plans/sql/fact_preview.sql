-- fact_preview: reference result over the landing tables (DuckDB dialect).
SELECT * FROM gold_fact_order_items
ORDER BY transaction_id ASC NULLS FIRST, seq_no ASC NULLS FIRST, transaction_ts ASC NULLS FIRST, date_id ASC NULLS FIRST, transaction_date ASC NULLS FIRST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST, channel ASC NULLS FIRST, coupon_code ASC NULLS FIRST, coupon_flag ASC NULLS FIRST, unit_price_currency ASC NULLS FIRST, quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, gross_amount ASC NULLS FIRST, discount_percent ASC NULLS FIRST, discount_amount ASC NULLS FIRST, tax_amount ASC NULLS FIRST, net_amount ASC NULLS FIRST, net_amount_sgd ASC NULLS FIRST
LIMIT 5
