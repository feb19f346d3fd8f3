-- uses: history_parse, watched_codes
SELECT fetch_id, row_no, stock_code, trade_date, '00:00:00' AS trade_time, tv, t, o, h, l, c, d, v
FROM history_parse SEMI JOIN watched_codes USING (stock_code)
WHERE status = 'ok'
QUALIFY (trade_date, tv, t, o, h, l, c, d, v) IS DISTINCT FROM
    lag((trade_date, tv, t, o, h, l, c, d, v))
    OVER (PARTITION BY stock_code ORDER BY fetch_id, row_no)
