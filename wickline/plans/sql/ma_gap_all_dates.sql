-- uses: ma_refresh, open_days
WITH counted AS (
    SELECT screened.cal_date AS on_date, r.*, (ma5 - ma20) / abs(nullif(ma20, 0)) * 100 AS gap,
           unnest(['above', 'below']) AS compare_type
    FROM open_days screened
    JOIN open_days recent ON screened.ordinal - recent.ordinal BETWEEN 0 AND 4
    JOIN ma_refresh r ON trade_date = recent.cal_date
)
SELECT on_date, stock_code, compare_type,
       (count(DISTINCT trade_date) FILTER (if(compare_type = 'above', gap >= 3, gap <= -3)))::INT
           AS hit_days
FROM counted
GROUP BY on_date, stock_code, compare_type
HAVING hit_days > 0 AND count(ma5 + ma20) = count(*)
