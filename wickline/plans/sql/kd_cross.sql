-- uses: clean_calls, kd_cross_all
SELECT call_id, stock_code, trade_date, result
FROM clean_calls JOIN kd_cross_all USING (stock_code)
WHERE proc_name = 'kd_cross' AND trade_date BETWEEN start_date AND end_date
