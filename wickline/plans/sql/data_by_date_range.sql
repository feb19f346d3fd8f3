-- uses: clean_calls
SELECT call_id, stock_data.*
FROM clean_calls JOIN stock_data ON clean_calls.stock_code = stock_data.stock_code
WHERE proc_name = 'data_by_date_range' AND trade_date BETWEEN start_date AND end_date
