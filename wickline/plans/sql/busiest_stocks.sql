SELECT trade_date, stock_code, count(*) AS landed_rows,
       sum(count(*)) OVER (PARTITION BY trade_date)::BIGINT AS day_rows
FROM (
    SELECT polled_at::DATE AS trade_date, upper(trim(stock_code, ' ')) AS stock_code
    FROM quote_polls
)
GROUP BY trade_date, stock_code
QUALIFY landed_rows * 50 >= day_rows
