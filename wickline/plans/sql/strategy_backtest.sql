-- An account is its shares or its cash after its latest trade, valued on every date.
-- uses: current_bars, kd_cross_all, ma_cross
WITH kept AS (
    SELECT stock_code, trade_date, open_price, close_price, unnest(['kd', 'ma', 'hold']) AS strategy
    FROM current_bars
    WHERE open_price > 0 AND low_price > 0 AND close_price BETWEEN low_price AND high_price
),
crosses AS (
    SELECT 'kd' AS strategy, stock_code, trade_date, result FROM kd_cross_all
    UNION ALL SELECT 'ma', stock_code, trade_date, result FROM ma_cross
),
positions AS (
    SELECT k.*, k.strategy = 'hold' OR coalesce(result = 'golden_cross', false) AS holds
    FROM kept k ASOF LEFT JOIN crosses c
        ON k.strategy = c.strategy AND k.stock_code = c.stock_code AND k.trade_date > c.trade_date
),
orders AS (
    SELECT *, holds <> lag(holds, 1, false)
                  OVER (PARTITION BY strategy, stock_code ORDER BY trade_date) AS trades_now
    FROM positions
),
accounts AS (
    SELECT *, product(if(trades_now, 0.998 * if(holds, 1 / open_price, open_price), 1))
                  OVER (PARTITION BY strategy, stock_code ORDER BY trade_date) AS shares_or_cash
    FROM orders
),
every_date AS (
    FROM (SELECT DISTINCT strategy, stock_code FROM kept), (SELECT DISTINCT trade_date FROM kept)
)
SELECT e.strategy, e.trade_date,
       count(*) FILTER (trades_now AND a.trade_date = e.trade_date) AS trades,
       count(*) FILTER (holds) AS held,
       avg(coalesce(shares_or_cash * if(holds, close_price, 1), 1)) AS equity
FROM every_date e ASOF LEFT JOIN accounts a
    ON e.strategy = a.strategy AND e.stock_code = a.stock_code AND e.trade_date >= a.trade_date
GROUP BY e.strategy, e.trade_date
