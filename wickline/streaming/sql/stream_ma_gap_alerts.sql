-- uses: quote_parse, open_days, ma_refresh
WITH gaps AS (
    SELECT q.*, ma20, (z - ma20) / abs(nullif(ma20, 0)) * 100 AS gap
    FROM quote_parse q
    ASOF JOIN ma_refresh r ON q.stock_code = r.stock_code AND q.trade_date > r.trade_date
    WHERE z > 0 AND q.trade_date IN (SELECT cal_date FROM open_days)
)
SELECT stock_code, trade_date, if(gap > 0, 'above', 'below') AS compare_type, poll_id, z, ma20, gap
FROM gaps WHERE abs(gap) >= 5
QUALIFY poll_id = min(poll_id) OVER (PARTITION BY stock_code, trade_date, compare_type)
