-- uses: landed_quotes
SELECT stock_code, date_trunc('minute', polled_at) AS minute_start,
       first(z ORDER BY polled_at, poll_id) AS open_price, max(z) AS high_price,
       min(z) AS low_price, last(z ORDER BY polled_at, poll_id) AS close_price, count(*) AS quotes
FROM landed_quotes
WHERE z > 0 AND landed_at <= polled_at + INTERVAL 10 MINUTE
GROUP BY 1, 2
