-- A close goes through text so that its decimal digits, and not its binary ones, are rounded.
WITH spans AS (
    SELECT DISTINCT stock_code, trade_date, unnest([5, 10, 20, 60, 120, 240]) AS n FROM daily_bars
),
closes AS MATERIALIZED (
    SELECT stock_code, trade_date, (close_price::TEXT::DECIMAL(15, 2) * 100)::BIGINT AS cents
    FROM daily_bars
),
means AS (
    SELECT s.stock_code, s.trade_date, n, round(sum(cents) * 10000 / count(cents)) / 1e6 AS mean
    FROM spans s JOIN closes b
        ON b.stock_code = s.stock_code AND s.trade_date - b.trade_date BETWEEN 0 AND n - 1
    GROUP BY 1, 2, 3
)
SELECT bar_id, stock_code, trade_date, ma[1] AS ma5, ma[2] AS ma10, ma[3] AS ma20, ma[4] AS ma60,
       ma[5] AS ma120, ma[6] AS ma240
FROM daily_bars
JOIN (SELECT stock_code, trade_date, list(mean ORDER BY n) AS ma FROM means GROUP BY 1, 2)
    USING (stock_code, trade_date)
