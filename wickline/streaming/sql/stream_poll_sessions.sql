-- uses: landed_quotes
WITH marked AS (
    SELECT *, polled_at - INTERVAL 30 SECOND
        > lag(polled_at) OVER (PARTITION BY stock_code ORDER BY polled_at) AS after_break
    FROM landed_quotes WHERE landed_at <= polled_at + INTERVAL 10 MINUTE
),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY stock_code ORDER BY polled_at)
        AS breaks
    FROM marked
)
SELECT stock_code, min(polled_at) AS first_poll, max(polled_at) AS last_poll, count(*) AS polls,
       count(*) FILTER (status = 'ok') AS usable_polls
FROM numbered GROUP BY stock_code, breaks
