WITH placed AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY stock_code) AS total
    FROM stock_data
    WINDOW in_order AS (
        PARTITION BY stock_code ORDER BY trade_date, trade_time NULLS FIRST, record_id
    )
    QUALIFY (trade_date, trade_time, tv, t, o, h, l, c, d, v) IS DISTINCT FROM
        lag((trade_date, trade_time, tv, t, o, h, l, c, d, v)) OVER in_order
)
SELECT record_id, stock_code, trade_date, trade_time, tv, t, o, h, l, c, d, v,
       lead(place, 1, total + 1) OVER (PARTITION BY stock_code ORDER BY place) - place AS copies
FROM placed
