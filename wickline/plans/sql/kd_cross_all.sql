-- uses: current_bars
SELECT stock_code, trade_date, CASE
    WHEN k_value > d_value AND lag(k_value <= d_value AND d_value < 20) OVER by_date
    THEN 'golden_cross'
    WHEN k_value < d_value AND lag(k_value >= d_value AND d_value > 80) OVER by_date
    THEN 'death_cross' END AS result
FROM current_bars
WINDOW by_date AS (PARTITION BY stock_code ORDER BY trade_date)
QUALIFY result IS NOT NULL
