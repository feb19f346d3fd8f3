-- uses: current_bars, end_of_day_quotes
SELECT stock_code, date_trunc('month', trade_date)::DATE AS month_start,
       count(*) FILTER (kind = 'equal') AS equal_days,
       count(*) FILTER (kind = 'different') AS different_days,
       count(*) FILTER (kind = 'quote') AS quote_only_days,
       count(*) FILTER (kind = 'bar') AS bar_only_days
FROM (
    SELECT stock_code, trade_date, CASE
        WHEN bar_id IS NULL THEN 'quote' WHEN record_id IS NULL THEN 'bar'
        WHEN c IS NULL AND close_price IS NULL OR abs(c - close_price) < 0.005 THEN 'equal'
        ELSE 'different' END AS kind
    FROM end_of_day_quotes FULL JOIN current_bars USING (stock_code, trade_date)
)
GROUP BY 1, 2
