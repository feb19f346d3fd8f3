-- uses: current_bars
WITH paired AS (
    SELECT stock_code, trade_date,
           open_price AS o, high_price AS h, low_price AS l, close_price AS c,
           lag({o: o, h: h, l: l, c: c}) OVER (PARTITION BY stock_code ORDER BY trade_date) AS p
    FROM current_bars
)
SELECT stock_code, trade_date, CASE
    WHEN p.o IS NULL THEN 99
    WHEN l > p.h THEN 3
    WHEN h < p.l THEN -3
    WHEN o > p.o AND h > p.h AND l > p.l AND c > p.c THEN 2
    WHEN o < p.o AND h < p.h AND l < p.l AND c < p.c THEN -2
    ELSE coalesce((c > p.c)::INT - (c < p.c)::INT, 99) END AS up_down
FROM paired
