-- uses: clean_calls
SELECT call_id, (
    SELECT avg(c) FROM stock_data q
    WHERE q.stock_code = clean_calls.stock_code AND trade_date BETWEEN start_date AND end_date
) AS avg_price
FROM clean_calls WHERE proc_name = 'avg_price'
