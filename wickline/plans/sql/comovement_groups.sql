-- uses: traded_bars, current_listings
WITH RECURSIVE moves AS (
    SELECT stock_code, trade_date, category, ln(close_price / close_before) AS move
    FROM traded_bars LEFT JOIN current_listings USING (stock_code)
    WHERE bar_no > 1 AND year(trade_date) = 2024
),
links AS MATERIALIZED (
    SELECT a.stock_code AS one, b.stock_code AS other
    FROM moves a JOIN moves b USING (category, trade_date)
    WHERE category <> ''
    GROUP BY one, other
    HAVING count(*) >= 60 AND corr(a.move, b.move) >= 0.8
       AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
),
reach(stock_code, reached) AS (
    SELECT stock_code, stock_code FROM moves
    UNION SELECT stock_code, other FROM reach JOIN links ON one = reached
)
SELECT stock_code, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY stock_code
