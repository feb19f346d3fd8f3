WITH compared AS (
    SELECT *, row_number() OVER in_order AS place, c > lag(c) OVER in_order AS rose
    FROM stock_data
    WINDOW in_order AS (
        PARTITION BY stock_code ORDER BY trade_date, trade_time NULLS FIRST, record_id
    )
)
SELECT stock_code, trade_date,
       count(*) FILTER (rose) OVER (PARTITION BY stock_code ORDER BY place ROWS 4 PRECEDING)::INT
           AS days_price_up,
       days_price_up > 3 AS is_rising
FROM compared
QUALIFY place = max(place) OVER (PARTITION BY stock_code, trade_date)
