-- uses: quote_parse, official_rows
SELECT stock_code, trade_date, count(*) AS quotes,
       last(z ORDER BY polled_at, poll_id) AS last_price, nullif(o.c, 0) AS official_close,
       CASE WHEN o.c <> 0 THEN count(*) FILTER (z < o.l OR z > o.h) END AS outside_range
FROM quote_parse LEFT JOIN official_rows o USING (stock_code, trade_date)
WHERE z > 0
GROUP BY stock_code, trade_date, o.c
