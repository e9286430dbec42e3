-- net_sales_after_returns: reference result over the landing tables (DuckDB dialect).
WITH latest AS (
  SELECT * FROM order_returns
  QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY landed_at DESC NULLS LAST, file_name DESC NULLS LAST,
    order_id NULLS FIRST, item_seq NULLS FIRST, kind NULLS FIRST, return_ts NULLS FIRST, refund_amount NULLS FIRST,
    refund_currency NULLS FIRST, reason NULLS FIRST) = 1
),
priced AS (
  SELECT return_id, order_id, TRY_CAST(item_seq AS INTEGER) AS seq_no,
         CAST(ceil(TRY_CAST(replace(refund_amount, '$', '') AS DOUBLE) * inr_rate
              / (SELECT inr_rate FROM fx_rates WHERE currency = 'SGD')) AS BIGINT) AS refund
  FROM latest LEFT JOIN fx_rates ON currency = upper(trim(refund_currency))
),
placed AS (
  SELECT return_id, CAST(date_trunc('month', min(transaction_date)) AS DATE) AS month,
         any_value(refund) IS NULL OR count(net_amount_sgd) = 0 AS unpriced, any_value(refund) AS refund
  FROM priced p JOIN gold_fact_order_items f ON f.transaction_id = p.order_id AND f.seq_no = p.seq_no GROUP BY return_id
),
refunds AS (
  SELECT month, count(*) AS returns, count_if(unpriced) AS unpriced, coalesce(sum(refund) FILTER (NOT unpriced), 0) AS refund
  FROM placed GROUP BY month
),
sales AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, coalesce(sum(net_amount_sgd), 0) AS net
  FROM gold_fact_order_items GROUP BY 1
)
SELECT s.month, CAST(net AS BIGINT) AS net_sgd, coalesce(returns, 0) AS returns, CAST(coalesce(unpriced, 0) AS BIGINT) AS unpriced_returns,
       CAST(coalesce(refund, 0) AS BIGINT) AS refund_sgd, CAST(net - coalesce(refund, 0) AS BIGINT) AS net_after_returns_sgd
FROM sales s LEFT JOIN refunds r ON r.month IS NOT DISTINCT FROM s.month
