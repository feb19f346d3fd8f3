-- Every stock's whole state after each of its loads.
WITH states AS (
    SELECT stock_code, trade_date, load, open_price AS o, high_price AS h, low_price AS l,
           close_price AS c, k_value AS k, d_value AS d
    FROM (SELECT DISTINCT stock_code, loaded_at AS load FROM daily_bars)
    JOIN daily_bars USING (stock_code)
    WHERE loaded_at <= load
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY stock_code, trade_date, load)
),
paired AS (
    SELECT *, lag({o: o, h: h, l: l, c: c, k: k, d: d})
                  OVER (PARTITION BY stock_code, load ORDER BY trade_date) AS p
    FROM states
),
published AS (
    SELECT stock_code, trade_date, load, CASE
        WHEN p.o IS NULL THEN 99
        WHEN l > p.h THEN 3
        WHEN h < p.l THEN -3
        WHEN o > p.o AND h > p.h AND l > p.l AND c > p.c THEN 2
        WHEN o < p.o AND h < p.h AND l < p.l AND c < p.c THEN -2
        ELSE coalesce((c > p.c)::INT - (c < p.c)::INT, 99) END AS up_down, CASE
        WHEN k > d AND p.k <= p.d AND p.d < 20 THEN 'golden_cross'
        WHEN k < d AND p.k >= p.d AND p.d > 80 THEN 'death_cross' END AS signal
    FROM paired
)
SELECT stock_code, trade_date, load AS loaded_at,
       lag(up_down) OVER by_load AS old_up_down, up_down AS new_up_down,
       lag(signal) OVER by_load AS old_signal, signal AS new_signal
FROM published
WINDOW by_load AS (PARTITION BY stock_code, trade_date ORDER BY load)
QUALIFY old_up_down IS NOT NULL
    AND (old_up_down <> new_up_down OR old_signal IS DISTINCT FROM new_signal)
