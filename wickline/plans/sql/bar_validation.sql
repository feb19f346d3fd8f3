-- uses: current_bars, open_days
WITH checked AS (
    SELECT bar_id, stock_code, trade_date,
           bar_id NOT IN (SELECT bar_id FROM current_bars) AS superseded,
           list_count([open_price, high_price, low_price, close_price, volume]) < 5 AS null_value,
           open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 AS no_price,
           high_price < open_price OR high_price < low_price OR high_price < close_price
               OR low_price > open_price OR low_price > close_price AS bad_range,
           volume < 0 AS negative_volume,
           trade_date NOT IN (SELECT cal_date FROM open_days) AS not_open_day,
           stock_code NOT IN (SELECT stock_code FROM stock_list) AS unlisted_stock
    FROM daily_bars
)
SELECT bar_id, stock_code, trade_date, finding
FROM (
    UNPIVOT checked ON COLUMNS(* EXCLUDE (bar_id, stock_code, trade_date))
    INTO NAME finding VALUE applies
)
WHERE applies
