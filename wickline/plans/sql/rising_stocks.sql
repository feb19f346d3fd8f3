-- uses: rising_all_dates
SELECT stock_code, days_price_up FROM rising_all_dates
WHERE trade_date <= DATE '2023-12-31'
QUALIFY is_rising AND trade_date = max(trade_date) OVER (PARTITION BY stock_code)
