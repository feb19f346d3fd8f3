-- uses: traded_bars
SELECT stock_code, min(trade_date) AS start_date, max(trade_date) AS end_date,
       count(*)::INT AS rises,
       arg_max(close_price, bar_no) / arg_min(close_before, bar_no) AS growth
FROM (
    SELECT *, bar_no - row_number() OVER (PARTITION BY stock_code ORDER BY bar_no) AS streak
    FROM traded_bars WHERE close_price > close_before
)
GROUP BY stock_code, streak
HAVING rises >= 3
