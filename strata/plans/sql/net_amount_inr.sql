-- net_amount_inr: reference result over the landing tables (DuckDB dialect).
SELECT f.transaction_id, f.seq_no, f.unit_price_currency, f.net_amount,
       CAST(ceil(f.net_amount * fx.inr_rate) AS BIGINT) AS net_amount_inr
FROM gold_fact_order_items f LEFT JOIN fx ON fx.currency = upper(trim(f.unit_price_currency))
