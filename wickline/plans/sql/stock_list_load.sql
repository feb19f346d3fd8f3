-- uses: listed_stocks, top_holdings
WITH known AS (
    SELECT l.page_id, h.stock_code
    FROM listing_pages l JOIN top_holdings h ON h.fetched_at <= l.fetched_at
    QUALIFY rank() OVER (PARTITION BY l.page_id ORDER BY h.fetched_at DESC, h.page_id DESC) = 1
)
SELECT * EXCLUDE (fetched_at), EXISTS (
    SELECT 1 FROM known k WHERE k.page_id = s.page_id AND k.stock_code = s.stock_code
) AS is_top_holding
FROM listed_stocks s
