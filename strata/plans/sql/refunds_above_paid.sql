-- refunds_above_paid: reference result over the landing tables (DuckDB dialect).
WITH latest AS (
  SELECT * FROM order_returns
  QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY landed_at DESC NULLS LAST, file_name DESC NULLS LAST,
    order_id NULLS FIRST, item_seq NULLS FIRST, kind NULLS FIRST, return_ts NULLS FIRST, refund_amount NULLS FIRST,
    refund_currency NULLS FIRST, reason NULLS FIRST) = 1
),
sgd AS (SELECT currency, inr_rate, (SELECT inr_rate FROM fx_rates WHERE currency = 'SGD') AS target FROM fx_rates),
given AS (
  SELECT order_id, TRY_CAST(item_seq AS INTEGER) AS seq, count(*) AS returns,
         coalesce(sum(TRY_CAST(replace(refund_amount, '$', '') AS DOUBLE) * inr_rate / target), 0) AS refunded
  FROM latest LEFT JOIN sgd ON currency = upper(trim(refund_currency)) GROUP BY ALL
),
paid AS (
  SELECT transaction_id, seq_no, sum(net_amount * inr_rate / target) AS paid
  FROM gold_fact_order_items LEFT JOIN sgd ON currency = upper(trim(unit_price_currency))
  GROUP BY ALL HAVING count(*) = count(net_amount * inr_rate)
)
SELECT transaction_id, seq_no, returns, paid AS paid_sgd, refunded AS refunded_sgd, refunded - paid AS excess_sgd
FROM paid JOIN given ON order_id = transaction_id AND seq = seq_no WHERE refunded - paid > 0.005
