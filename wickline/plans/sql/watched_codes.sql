-- The distinct clean codes on the watchlist.
SELECT DISTINCT upper(trim(stock_code, ' ')) AS stock_code FROM watchlist
