-- uses: indicator_table, current_listings
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY trade_date) AS bar_no
    FROM indicator_table
)
SELECT stock_code, x.trade_date, x.kd_signal, c.trade_date AS confirmed_on, c.up_down,
       c.volume_type, stock_name
FROM numbered x JOIN numbered c USING (stock_code) LEFT JOIN current_listings USING (stock_code)
WHERE c.bar_no - x.bar_no BETWEEN 0 AND 2 AND c.volume_type IN (1, 2)
  AND CASE x.kd_signal WHEN 'golden_cross' THEN c.up_down IN (1, 2, 3)
                       WHEN 'death_cross' THEN c.up_down IN (-1, -2, -3) END
QUALIFY c.bar_no = min(c.bar_no) OVER (PARTITION BY stock_code, x.bar_no)
