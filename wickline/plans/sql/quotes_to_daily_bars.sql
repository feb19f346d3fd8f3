-- uses: quote_parse, open_days
SELECT stock_code, trade_date, nullif(o, 0) AS open_price, nullif(h, 0) AS high_price,
       nullif(l, 0) AS low_price, z AS close_price, v * 1000 AS volume,
       count(*) OVER (PARTITION BY stock_code, trade_date) AS quotes
FROM quote_parse JOIN open_days ON cal_date = trade_date
WHERE z > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY stock_code, trade_date ORDER BY polled_at DESC, poll_id DESC
)
