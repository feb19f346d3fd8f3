WITH accepted AS (
    SELECT * FROM daily_bars b
    WHERE NOT EXISTS (
        SELECT 1 FROM daily_bars e
        WHERE e.stock_code = b.stock_code AND e.bar_id < b.bar_id AND e.trade_date >= b.trade_date
    )
)
SELECT bar_id, stock_code, trade_date, CASE
    WHEN k_value > d_value AND lag(k_value <= d_value AND d_value < 20) OVER by_arrival
    THEN 'golden_cross'
    WHEN k_value < d_value AND lag(k_value >= d_value AND d_value > 80) OVER by_arrival
    THEN 'death_cross' END AS result
FROM accepted
WINDOW by_arrival AS (PARTITION BY stock_code ORDER BY bar_id)
QUALIFY result IS NOT NULL
