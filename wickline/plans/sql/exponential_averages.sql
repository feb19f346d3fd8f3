-- uses: traded_bars
WITH RECURSIVE walk(stock_code, trade_date, bar_no, ema) AS (
    SELECT stock_code, trade_date, bar_no, repeat([close_price], 6)
    FROM traded_bars WHERE bar_no = 1
    UNION ALL
    SELECT b.stock_code, b.trade_date, b.bar_no, list_transform(
        [5, 10, 20, 60, 120, 240], lambda n, i: ema[i] + 2 / (n + 1) * (close_price - ema[i])
    )
    FROM walk JOIN traded_bars b ON b.stock_code = walk.stock_code AND b.bar_no = walk.bar_no + 1
)
SELECT stock_code, trade_date, ema[1] AS ema5, ema[2] AS ema10, ema[3] AS ema20, ema[4] AS ema60,
       ema[5] AS ema120, ema[6] AS ema240
FROM walk
