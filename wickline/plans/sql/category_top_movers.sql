-- uses: traded_bars, current_listings
WITH closes AS (
    SELECT stock_code, date_trunc('month', trade_date)::DATE AS month_start,
           coalesce(nullif(category, ''), 'unknown') AS category,
           arg_max(close_price, trade_date) AS month_close
    FROM traded_bars LEFT JOIN current_listings USING (stock_code) GROUP BY 1, 2, 3
),
growths AS (
    SELECT m.*, m.month_close / earlier.month_close AS growth
    FROM closes m JOIN closes earlier
        ON earlier.stock_code = m.stock_code
       AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
)
SELECT month_start, category,
       row_number() OVER (PARTITION BY month_start, category ORDER BY growth DESC, stock_code)::INT
           AS mover_rank,
       stock_code, growth
FROM growths QUALIFY mover_rank <= 5
