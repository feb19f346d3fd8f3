-- uses: official_rows
SELECT stock_code, trade_date, fetch_id, tv, t, o, h, l, c, signed_d, v, fetches
FROM official_rows JOIN (
    SELECT stock_code, trade_date, count(DISTINCT fetch_id) AS fetches
    FROM history_parse GROUP BY stock_code, trade_date
) USING (stock_code, trade_date)
