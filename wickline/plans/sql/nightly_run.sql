-- uses: numbered_extended_bars as daily_bars, indicator_table
SELECT * EXCLUDE (kd_signal)
FROM indicator_table
SEMI JOIN (FROM extended_bars WHERE bar_id IS NULL) USING (stock_code, trade_date)
