-- uses: traded_bars, top_holdings
WITH held AS (
    SELECT DISTINCT trade_date, stock_code
    FROM (SELECT DISTINCT trade_date FROM traded_bars) JOIN top_holdings ON fetched_at < trade_date
    QUALIFY rank() OVER (PARTITION BY trade_date ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT trade_date, count(*)::INT AS members, avg(close_price / close_before) AS mean_growth,
       100 * product(mean_growth) OVER (ORDER BY trade_date) AS index_level
FROM traded_bars JOIN held USING (trade_date, stock_code)
WHERE bar_no > 1 GROUP BY trade_date
