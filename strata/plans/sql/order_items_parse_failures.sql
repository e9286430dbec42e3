-- order_items_parse_failures: reference result over the landing tables (DuckDB dialect).
WITH p AS (
  SELECT order_id, item_seq AS raw_item_seq, file_name,
         dt, CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS p_dt,
         order_ts, coalesce(try_strptime(order_ts, '%Y-%m-%d %H:%M:%S'),
                            try_strptime(order_ts, '%d-%m-%Y %H:%M')) AS p_order_ts,
         item_seq, CASE WHEN regexp_full_match(item_seq, '\s*[+-]?[0-9]+\s*')
                        THEN TRY_CAST(item_seq AS INTEGER) END AS p_item_seq,
         quantity, CASE WHEN quantity = 'Two' THEN 2
                        WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
                        THEN TRY_CAST(quantity AS INTEGER) END AS p_quantity,
         unit_price, TRY_CAST(replace(unit_price, '$', '') AS DOUBLE) AS p_unit_price,
         discount_pct, TRY_CAST(replace(discount_pct, '%', '') AS DOUBLE) AS p_discount_pct,
         tax_amount, TRY_CAST(regexp_replace(tax_amount, '[^0-9.\-]', '', 'g') AS DOUBLE) AS p_tax_amount
  FROM order_item_survivors)
SELECT order_id, raw_item_seq AS item_seq, 'dt' AS column_name, dt AS raw_value, file_name FROM p WHERE dt IS NOT NULL AND p_dt IS NULL
UNION ALL
SELECT order_id, raw_item_seq AS item_seq, 'order_ts' AS column_name, order_ts AS raw_value, file_name FROM p WHERE order_ts IS NOT NULL AND p_order_ts IS NULL
UNION ALL
SELECT order_id, raw_item_seq AS item_seq, 'item_seq' AS column_name, item_seq AS raw_value, file_name FROM p WHERE item_seq IS NOT NULL AND p_item_seq IS NULL
UNION ALL
SELECT order_id, raw_item_seq AS item_seq, 'quantity' AS column_name, quantity AS raw_value, file_name FROM p WHERE quantity IS NOT NULL AND p_quantity IS NULL
UNION ALL
SELECT order_id, raw_item_seq AS item_seq, 'unit_price' AS column_name, unit_price AS raw_value, file_name FROM p WHERE unit_price IS NOT NULL AND p_unit_price IS NULL
UNION ALL
SELECT order_id, raw_item_seq AS item_seq, 'discount_pct' AS column_name, discount_pct AS raw_value, file_name FROM p WHERE discount_pct IS NOT NULL AND p_discount_pct IS NULL
UNION ALL
SELECT order_id, raw_item_seq AS item_seq, 'tax_amount' AS column_name, tax_amount AS raw_value, file_name FROM p WHERE tax_amount IS NOT NULL AND p_tax_amount IS NULL
