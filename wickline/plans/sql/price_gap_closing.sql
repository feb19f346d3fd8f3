-- uses: current_bars
WITH sound AS (
    SELECT *, row_number() OVER by_date AS bar_no,
           lag(high_price) OVER by_date AS high_before, lag(low_price) OVER by_date AS low_before
    FROM current_bars WHERE low_price > 0 AND high_price >= low_price
    WINDOW by_date AS (PARTITION BY stock_code ORDER BY trade_date)
),
gaps AS (
    SELECT *, 3 AS up_down, high_before AS gap_edge FROM sound WHERE low_price > high_before
    UNION ALL SELECT *, -3, low_before FROM sound WHERE high_price < low_before
)
SELECT g.stock_code, g.trade_date, up_down, gap_edge, min(later.trade_date) AS closed_on,
       min(later.bar_no - g.bar_no)::INT AS bars_to_close
FROM gaps g LEFT JOIN sound later
    ON later.stock_code = g.stock_code AND later.bar_no > g.bar_no
   AND if(up_down = 3, later.low_price <= gap_edge, later.high_price >= gap_edge)
GROUP BY 1, 2, 3, 4
