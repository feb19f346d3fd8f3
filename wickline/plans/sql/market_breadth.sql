-- uses: candlestick_all
SELECT trade_date, count(*) AS stocks,
       count(*) FILTER (up_down IN (1, 2, 3)) AS advancing,
       count(*) FILTER (up_down IN (-1, -2, -3)) AS declining,
       count(*) FILTER (up_down = 0) AS unchanged,
       count(*) FILTER (up_down = 3) AS gaps_up,
       count(*) FILTER (up_down = -3) AS gaps_down,
       sum(advancing - declining) OVER (ORDER BY trade_date)::BIGINT AS advance_decline_line
FROM candlestick_all GROUP BY trade_date
