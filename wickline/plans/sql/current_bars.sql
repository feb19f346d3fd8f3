-- One bar per stock and date: the one loaded last.
SELECT * FROM daily_bars
QUALIFY bar_id = max(bar_id) OVER (PARTITION BY stock_code, trade_date)
