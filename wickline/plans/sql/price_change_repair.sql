-- uses: end_of_day_quotes
SELECT record_id, stock_code, trade_date,
       lag(c) OVER (PARTITION BY stock_code ORDER BY trade_date) AS previous_close,
       CASE WHEN abs(abs(c - previous_close) - abs(d)) < 0.005
            THEN if(c < previous_close, -abs(d), abs(d)) END AS signed_d
FROM end_of_day_quotes WHERE c > 0
