-- uses: quote_parse, open_days, watched_codes
SELECT poll_id, stock_code, trade_date, trade_time, tv, 0::DOUBLE AS t, o, h, l, y AS c, d, v
FROM quote_parse JOIN watched_codes USING (stock_code) JOIN open_days ON cal_date = trade_date
WHERE status = 'ok'
QUALIFY (trade_date, trade_time, tv, o, h, l, y, d, v) IS DISTINCT FROM
    lag((trade_date, trade_time, tv, o, h, l, y, d, v))
    OVER (PARTITION BY stock_code ORDER BY poll_id)
