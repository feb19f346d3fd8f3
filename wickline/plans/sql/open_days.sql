-- The open dates, numbered across years.
SELECT cal_date, row_number() OVER (ORDER BY cal_date) AS ordinal
FROM (SELECT DISTINCT cal_date FROM trading_calendar WHERE day_of_stock <> -1)
