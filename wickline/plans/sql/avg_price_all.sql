-- uses: end_of_day_quotes
SELECT stock_code, avg_price, avg_traded_price, coalesce(traded_days, 0) AS traded_days
FROM (
    SELECT stock_code, avg(c) FILTER (year(trade_date) = 2023) AS avg_price
    FROM stock_data GROUP BY stock_code
)
LEFT JOIN (
    SELECT stock_code, avg(c) AS avg_traded_price, count(*) AS traded_days
    FROM end_of_day_quotes WHERE year(trade_date) = 2023 AND c > 0 GROUP BY stock_code
) USING (stock_code)
