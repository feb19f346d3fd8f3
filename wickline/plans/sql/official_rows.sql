-- One history row per stock and date: the usable one fetched last.
-- uses: history_parse
SELECT * FROM history_parse
WHERE status = 'ok'
QUALIFY 1 = row_number() OVER (
    PARTITION BY stock_code, trade_date ORDER BY fetched_at DESC, fetch_id DESC, row_no DESC
)
