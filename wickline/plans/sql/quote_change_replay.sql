-- uses: quote_parse
WITH placed AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY stock_code) AS total
    FROM quote_parse WHERE status = 'ok'
    WINDOW in_order AS (PARTITION BY stock_code ORDER BY polled_at, poll_id)
    QUALIFY (trade_date, trade_time, tv, z, y, o, h, l, v) IS DISTINCT FROM
        lag((trade_date, trade_time, tv, z, y, o, h, l, v)) OVER in_order
)
SELECT poll_id, stock_code, trade_time, z, v, polled_at AS valid_from,
       lead(polled_at) OVER by_place AS valid_to,
       lead(place, 1, total + 1) OVER by_place - place AS polls
FROM placed
WINDOW by_place AS (PARTITION BY stock_code ORDER BY place)
