-- uses: traded_bars
WITH recent AS (
    SELECT stock_code, trade_date,
           list((close_price::TEXT::DECIMAL(15, 2) * 100)::BIGINT)
               OVER (PARTITION BY stock_code ORDER BY trade_date ROWS 239 PRECEDING) AS closes
    FROM traded_bars
),
means AS (
    SELECT *, list_reverse(closes) AS cents, list_transform(
        [5, 10, 20, 60, 120, 240],
        lambda n: round(list_sum(cents[1:n]) * 10000 / len(cents[1:n])) / 1e6
    ) AS ma
    FROM recent
)
SELECT stock_code, trade_date, ma[1] AS ma5, ma[2] AS ma10, ma[3] AS ma20, ma[4] AS ma60,
       ma[5] AS ma120, ma[6] AS ma240
FROM means
