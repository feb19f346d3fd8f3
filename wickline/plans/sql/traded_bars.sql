-- The current bars with a close above 0, each with the close before it.
-- uses: current_bars
SELECT *,
       lag(close_price) OVER by_date AS close_before,
       row_number() OVER by_date AS bar_no
FROM current_bars
WHERE close_price > 0
WINDOW by_date AS (PARTITION BY stock_code ORDER BY trade_date)
