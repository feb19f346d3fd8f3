SELECT stock_code,
       row_number() OVER (PARTITION BY stock_code ORDER BY trade_date, bar_id)::INT AS seq_no,
       trade_date, open_price, high_price, low_price, close_price, volume
FROM daily_bars WHERE year(trade_date) = 2024
