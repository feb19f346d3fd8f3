-- uses: ma_refresh
SELECT stock_code, trade_date,
       CASE WHEN ma5 > ma20 AND lag(ma5 <= ma20) OVER by_date THEN 'golden_cross'
            WHEN ma5 < ma20 AND lag(ma5 >= ma20) OVER by_date THEN 'death_cross' END AS result,
       ma5, ma20
FROM (SELECT DISTINCT stock_code, trade_date, ma5, ma20 FROM ma_refresh)
WINDOW by_date AS (PARTITION BY stock_code ORDER BY trade_date)
QUALIFY result IS NOT NULL
