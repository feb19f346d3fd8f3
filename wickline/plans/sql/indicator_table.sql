-- uses: candlestick_all, kd_cross_all, volume_type_all
WITH compared AS MATERIALIZED (
    SELECT stock_code, trade_date, close_price,
           (close_price::TEXT::DECIMAL(15, 2) * 100)::BIGINT AS cents,
           close_price > lag(close_price) OVER (PARTITION BY stock_code ORDER BY trade_date) AS rose
    FROM current_bars
),
means AS (
    SELECT s.stock_code, s.trade_date, n, round(sum(b.cents) * 10000 / count(b.cents)) / 1e6 AS mean
    FROM (SELECT *, unnest([5, 10, 20, 60, 120, 240]) AS n FROM compared) s
    JOIN compared b
        ON b.stock_code = s.stock_code AND s.trade_date - b.trade_date BETWEEN 0 AND n - 1
    GROUP BY 1, 2, 3
)
SELECT stock_code, trade_date, close_price, up_down, result AS kd_signal,
       ma[1] AS ma5, ma[2] AS ma10, ma[3] AS ma20, ma[4] AS ma60, ma[5] AS ma120, ma[6] AS ma240,
       count(*) FILTER (rose)
           OVER (PARTITION BY stock_code ORDER BY trade_date ROWS 4 PRECEDING)::INT
           AS days_price_up,
       coalesce(v.volume_type, if(trade_date IN (SELECT cal_date FROM open_days), 0, 99))
           AS volume_type
FROM compared
JOIN candlestick_all USING (stock_code, trade_date)
JOIN (SELECT stock_code, trade_date, list(mean ORDER BY n) AS ma FROM means GROUP BY 1, 2)
    USING (stock_code, trade_date)
LEFT JOIN kd_cross_all USING (stock_code, trade_date)
LEFT JOIN (FROM volume_type_all WHERE compare_with = 20) v USING (stock_code, trade_date)
