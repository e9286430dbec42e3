-- landing_file_audit: reference result over the landing tables (DuckDB dialect).
WITH per_file AS (
  SELECT file_name, landed_at, count(*) AS lines,
         count(DISTINCT struct_pack(order_id, item_seq)) AS distinct_keys,
         count(*) FILTER (WHERE order_ts IS NOT NULL
                          AND coalesce(try_strptime(order_ts, '%Y-%m-%d %H:%M:%S'),
                                       try_strptime(order_ts, '%d-%m-%Y %H:%M')) IS NULL)
           AS unparsed_order_ts
  FROM order_items GROUP BY file_name, landed_at),
kept AS (SELECT file_name, count(*) AS n FROM order_item_survivors GROUP BY file_name)
SELECT p.file_name, p.landed_at, p.lines, p.distinct_keys, p.unparsed_order_ts,
       coalesce(k.n, 0) AS lines_surviving
FROM per_file p LEFT JOIN kept k USING (file_name)
