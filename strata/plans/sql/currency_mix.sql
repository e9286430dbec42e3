-- currency_mix: reference result over the landing tables (DuckDB dialect).
SELECT unit_price_currency, upper(trim(unit_price_currency)) AS normalized,
       EXISTS (SELECT 1 FROM fx_rates r WHERE r.currency = upper(trim(g.unit_price_currency))) AS has_rate,
       lines, net_local, net_sgd
FROM (SELECT unit_price_currency, count(*) AS lines, CAST(sum(net_amount) AS DOUBLE) AS net_local,
             CAST(sum(net_amount_sgd) AS BIGINT) AS net_sgd
      FROM gold_fact_order_items GROUP BY unit_price_currency) g
