-- Of the golden crosses that the same death cross would end, the first starts the period.
-- uses: kd_cross_all, traded_bars
WITH crosses AS (
    SELECT stock_code, trade_date, result, close_price
    FROM kd_cross_all JOIN traded_bars USING (stock_code, trade_date)
)
SELECT g.stock_code, g.trade_date AS entry_date, g.close_price AS entry_close,
       d.trade_date AS exit_date, d.close_price AS exit_close, exit_close / entry_close AS growth
FROM (FROM crosses WHERE result = 'golden_cross') g
ASOF LEFT JOIN (FROM crosses WHERE result = 'death_cross') d
    ON g.stock_code = d.stock_code AND g.trade_date < d.trade_date
QUALIFY entry_date = min(entry_date) OVER (PARTITION BY g.stock_code, exit_date)
