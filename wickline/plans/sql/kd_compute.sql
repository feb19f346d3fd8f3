-- uses: current_bars
WITH RECURSIVE raw AS MATERIALIZED (
    SELECT stock_code, trade_date, row_number() OVER nine AS bar_no,
           min(low_price) OVER nine AS lowest, max(high_price) OVER nine AS highest,
           if(highest = lowest, 50, 100 * (close_price - lowest) / (highest - lowest)) AS rsv
    FROM current_bars
    WHERE 0 < low_price AND low_price <= close_price AND close_price <= high_price
    WINDOW nine AS (PARTITION BY stock_code ORDER BY trade_date ROWS 8 PRECEDING)
),
walk(stock_code, bar_no, k_value, d_value) AS (
    SELECT DISTINCT stock_code, 0::BIGINT, 50::DOUBLE, 50::DOUBLE FROM raw
    UNION ALL
    SELECT raw.stock_code, raw.bar_no, k_value * 2 / 3 + rsv / 3 AS k, d_value * 2 / 3 + k / 3
    FROM walk JOIN raw ON raw.stock_code = walk.stock_code AND raw.bar_no = walk.bar_no + 1
)
SELECT stock_code, trade_date, rsv, k_value, d_value FROM raw JOIN walk USING (stock_code, bar_no)
