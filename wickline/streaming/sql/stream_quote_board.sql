-- uses: quote_parse
SELECT stock_code, poll_id, polled_at, trade_time, y, v,
       last_value(nullif(z, 0) IGNORE NULLS) OVER in_order AS last_price
FROM quote_parse WHERE status = 'ok'
WINDOW in_order AS (PARTITION BY stock_code ORDER BY polled_at, poll_id)
QUALIFY lead(poll_id) OVER in_order IS NULL
