-- uses: listed_stocks
WITH marked AS (
    SELECT *, [stock_name, market_type, category] AS said,
           said IS DISTINCT FROM lag(said) OVER in_order AS starts
    FROM listed_stocks
    WINDOW in_order AS (PARTITION BY stock_code ORDER BY fetched_at, page_id, row_no)
),
numbered AS (
    SELECT *, count_if(starts) OVER (
        PARTITION BY stock_code ORDER BY fetched_at, page_id, row_no
    )::INT AS version_no
    FROM marked
)
SELECT stock_code, version_no, stock_name, market_type, category,
       min(fetched_at) AS valid_from, max(fetched_at) AS last_seen,
       lead(min(fetched_at)) OVER (PARTITION BY stock_code ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY stock_code, version_no, stock_name, market_type, category
