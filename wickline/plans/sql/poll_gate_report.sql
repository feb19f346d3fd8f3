-- uses: open_days, watched_codes
SELECT trade_date,
       CASE WHEN trade_date NOT IN (SELECT cal_date FROM trading_calendar) THEN 'unknown_day'
            WHEN trade_date NOT IN (SELECT cal_date FROM open_days) THEN 'closed_day'
            WHEN code NOT IN (FROM watched_codes) THEN 'not_watched'
            ELSE 'admitted' END AS verdict,
       count(DISTINCT poll_id) AS polls, count(DISTINCT code) AS stocks
FROM (
    SELECT poll_id, polled_at::DATE AS trade_date, upper(trim(stock_code, ' ')) AS code
    FROM quote_polls
)
GROUP BY 1, 2
