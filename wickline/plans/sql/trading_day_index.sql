-- uses: open_days
WITH dates AS (
    SELECT unnest(generate_series(min(cal_date), max(cal_date), INTERVAL 1 DAY))::DATE AS this_date
    FROM trading_calendar
)
SELECT this_date AS cal_date,
       this_date IN (SELECT cal_date FROM open_days) AS is_open,
       (SELECT count(*) FROM open_days o WHERE o.cal_date <= this_date)::INT AS open_ordinal,
       (SELECT max(o.cal_date) FROM open_days o WHERE o.cal_date < this_date) AS previous_open,
       (SELECT min(o.cal_date) FROM open_days o WHERE o.cal_date > this_date) AS next_open
FROM dates
