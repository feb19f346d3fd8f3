-- One entry of the stock master per stock: the one inserted last.
SELECT * FROM stock_list
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY stock_code)
