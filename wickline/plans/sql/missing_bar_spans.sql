-- uses: open_days
WITH histories AS (
    SELECT stock_code, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM daily_bars GROUP BY stock_code
),
missed AS (
    SELECT h.stock_code, cal_date,
           ordinal - row_number() OVER (PARTITION BY h.stock_code ORDER BY ordinal) AS span
    FROM histories h
    JOIN open_days ON cal_date BETWEEN first_date AND last_date
    ANTI JOIN daily_bars b ON b.stock_code = h.stock_code AND b.trade_date = cal_date
)
SELECT stock_code, min(cal_date) AS start_date, max(cal_date) AS end_date,
       count(*)::INT AS missing_days
FROM missed GROUP BY stock_code, span
