-- uses: trading_day_index
WITH numbers AS (
    SELECT cal_date, max(day_of_stock) AS number FROM trading_calendar
    WHERE day_of_stock <> -1 GROUP BY cal_date
),
findings AS (
    SELECT cal_date, 'missing' AS finding
    FROM trading_day_index ANTI JOIN trading_calendar USING (cal_date)
    UNION SELECT cal_date, 'repeated' FROM trading_calendar GROUP BY cal_date HAVING count(*) > 1
    UNION SELECT cal_date, 'null_number' FROM trading_calendar WHERE day_of_stock IS NULL
    UNION SELECT cal_date, 'number_jump' FROM numbers
    QUALIFY number <> 1 + lag(number, 1, 0) OVER (PARTITION BY year(cal_date) ORDER BY cal_date)
    UNION SELECT cal_date, 'closed_with_bars' FROM trading_day_index
    WHERE NOT is_open AND cal_date IN (SELECT trade_date FROM daily_bars)
    UNION SELECT cal_date, 'open_without_bars' FROM trading_day_index
    WHERE is_open AND cal_date NOT IN (SELECT trade_date FROM daily_bars)
      AND cal_date >= (SELECT min(trade_date) FROM daily_bars)
      AND cal_date <= (SELECT max(trade_date) FROM daily_bars)
)
SELECT cal_date, finding, count(DISTINCT stock_code) AS stocks
FROM findings LEFT JOIN daily_bars ON trade_date = cal_date
GROUP BY cal_date, finding
