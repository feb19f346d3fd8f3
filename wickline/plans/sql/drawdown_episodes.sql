-- uses: current_bars
WITH kept AS (
    SELECT * FROM current_bars WHERE low_price > 0 AND close_price BETWEEN low_price AND high_price
),
peaks AS (
    SELECT stock_code, trade_date AS peak_date, close_price AS peak_close,
           lead(trade_date) OVER (PARTITION BY stock_code ORDER BY trade_date) AS recovered_on
    FROM (FROM kept
          QUALIFY close_price = max(close_price) OVER (PARTITION BY stock_code ORDER BY trade_date))
)
SELECT stock_code, peak_date, peak_close,
       first(trade_date ORDER BY close_price, trade_date) AS trough_date,
       min(close_price) AS trough_close, 1 - trough_close / peak_close AS depth,
       count(*)::INT AS bars_under, recovered_on
FROM peaks JOIN kept USING (stock_code)
WHERE trade_date > peak_date AND (trade_date < recovered_on OR recovered_on IS NULL)
GROUP BY stock_code, peak_date, peak_close, recovered_on
HAVING trough_close / peak_close <= 0.9
