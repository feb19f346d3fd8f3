-- uses: current_bars, end_of_day_quotes
WITH matched AS (
    SELECT *, CASE
        WHEN bar_id IS NULL THEN 'inserted'
        WHEN record_id IS NULL THEN 'kept'
        WHEN open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0 THEN 'kept'
        ELSE 'updated' END AS merge_action
    FROM current_bars
    FULL JOIN (FROM end_of_day_quotes WHERE o > 0 AND h > 0 AND l > 0 AND c > 0)
        USING (stock_code, trade_date)
)
SELECT stock_code, trade_date, open_price, high_price, low_price, close_price, volume,
       k_value, d_value, merge_action
FROM matched WHERE merge_action = 'kept'
UNION ALL
SELECT stock_code, trade_date, o, h, l, c, tv, k_value, d_value, merge_action
FROM matched WHERE merge_action <> 'kept'
