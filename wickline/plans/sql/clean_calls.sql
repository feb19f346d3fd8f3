-- The calls with clean stock codes.
SELECT * REPLACE (upper(trim(stock_code, ' ')) AS stock_code) FROM procedure_calls
