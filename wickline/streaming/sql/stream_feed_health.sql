-- uses: landed_quotes
SELECT time_bucket(INTERVAL 5 MINUTE, landed_at) - to_minutes(earlier) AS window_start,
       count(*) AS polls,
       count(*) FILTER (status = 'unreadable') AS unreadable,
       count(*) FILTER (status = 'no_quote') AS no_quote,
       count(*) FILTER (status = 'bad_size') AS bad_size,
       count(*) FILTER (landed_at > polled_at + INTERVAL 10 SECOND) AS late
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM landed_quotes)
GROUP BY 1
