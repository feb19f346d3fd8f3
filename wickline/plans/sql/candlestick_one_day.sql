-- uses: clean_calls, candlestick_all
SELECT call_id, stock_code, trade_date, up_down
FROM clean_calls JOIN candlestick_all USING (stock_code)
WHERE proc_name = 'candlestick' AND trade_date = on_date
