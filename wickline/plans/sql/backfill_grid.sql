-- uses: history_parse, watched_codes, end_of_day_quotes
WITH grid AS (
    SELECT stock_code, strftime(unnest(
        generate_series(DATE '2022-01-01', DATE '2025-03-01', INTERVAL 1 MONTH)
    ), '%Y%m01') AS request_date
    FROM watched_codes
),
tried AS (
    SELECT upper(trim(stock_code, ' ')) AS stock_code, request_date, count(*) AS tries,
           bool_or(fetch_id IN (SELECT fetch_id FROM history_parse)) AS fetched
    FROM history_responses GROUP BY 1, 2
),
held AS (
    SELECT stock_code, strftime(trade_date, '%Y%m01') AS request_date, count(*) AS dates
    FROM end_of_day_quotes GROUP BY 1, 2
)
SELECT stock_code, request_date, coalesce(tries, 0) AS attempts, coalesce(dates, 0) AS stored_days,
       CASE WHEN fetched THEN 'fetched' WHEN dates > 0 THEN 'stored'
            WHEN tries > 0 THEN 'failed' ELSE 'todo' END AS status
FROM grid
LEFT JOIN tried USING (stock_code, request_date)
LEFT JOIN held USING (stock_code, request_date)
