-- uses: ma_refresh
SELECT * FROM ma_refresh r
WHERE EXISTS (
    SELECT 1 FROM daily_bars fresh
    WHERE fresh.loaded_at >= TIMESTAMP '2024-12-13' AND fresh.stock_code = r.stock_code
      AND r.trade_date - fresh.trade_date BETWEEN 0 AND 239
)
