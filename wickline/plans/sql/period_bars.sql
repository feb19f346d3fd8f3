-- uses: current_bars
SELECT stock_code, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
       first(open_price ORDER BY trade_date) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, last(close_price ORDER BY trade_date) AS close_price,
       sum(volume) AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM current_bars)
WHERE open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0
GROUP BY 1, 2, 3
