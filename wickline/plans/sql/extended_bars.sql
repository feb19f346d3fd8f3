-- The current bars, and without a bar_id the traded history rows of open days that have no bar.
-- uses: official_rows, open_days
SELECT * FROM daily_bars
WHERE bar_id IN (SELECT max(bar_id) FROM daily_bars GROUP BY stock_code, trade_date)
UNION ALL BY NAME
SELECT stock_code, trade_date, o AS open_price, h AS high_price, l AS low_price, c AS close_price,
       tv AS volume
FROM official_rows
JOIN open_days ON cal_date = trade_date
ANTI JOIN daily_bars USING (stock_code, trade_date)
WHERE c > 0
