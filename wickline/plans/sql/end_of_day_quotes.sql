-- One end-of-day quote per stock and date: the one stored last.
SELECT * FROM stock_data
WHERE trade_time = '00:00:00'
QUALIFY record_id = max(record_id) OVER (PARTITION BY stock_code, trade_date)
