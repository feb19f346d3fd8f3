-- uses: ma_refresh, traded_bars
WITH lengths AS (SELECT unnest([5, 10, 20, 60, 120, 240]) AS n, unnest(range(1, 7)) AS place),
settings AS (
    SELECT *, unnest(['above', 'below']) AS compare_type FROM (
        SELECT a.n AS short_days, b.n AS long_days, a.place AS i, b.place AS j,
               unnest([1, 2, 3, 5, 10]) AS percentage
        FROM lengths a JOIN lengths b ON a.n < b.n
    )
),
outcomes AS (
    SELECT [r.ma5, r.ma10, r.ma20, r.ma60, r.ma120, r.ma240] AS ma,
           lead(close_price, 5) OVER (PARTITION BY r.stock_code ORDER BY bar_no) / close_price
               AS growth
    FROM traded_bars JOIN ma_refresh r USING (bar_id)
)
SELECT short_days, long_days, percentage, compare_type, count(growth) AS hits,
       count(*) FILTER (growth > 1) AS rose, avg(growth) AS mean_growth
FROM settings LEFT JOIN outcomes ON percentage
    <= (ma[i] - ma[j]) / abs(nullif(ma[j], 0)) * 100 * if(compare_type = 'above', 1, -1)
GROUP BY short_days, long_days, percentage, compare_type
