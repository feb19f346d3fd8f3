-- uses: holiday_parse
WITH notices AS (
    SELECT target_year, page_id FROM holiday_pages
    WHERE page_id IN (SELECT page_id FROM holiday_parse)
    QUALIFY row_number() OVER (PARTITION BY target_year ORDER BY fetched_at DESC, page_id DESC) = 1
),
dates AS (
    SELECT page_id, unnest(generate_series(
        make_date(target_year, 1, 1), make_date(target_year, 12, 31), INTERVAL 1 DAY
    ))::DATE AS cal_date
    FROM notices
),
judged AS (
    SELECT cal_date, holiday_name, CASE
        WHEN contains(holiday_name, '國曆新年開始交易日') THEN true
        WHEN contains(holiday_name, '農曆春節後開始交易日') THEN true
        WHEN last_session THEN true
        WHEN holiday_name IS NOT NULL OR isodow(cal_date) > 5 THEN false
        ELSE true END AS is_open
    FROM dates LEFT JOIN holiday_parse USING (page_id, cal_date)
)
SELECT cal_date,
       if(is_open, count_if(is_open) OVER (PARTITION BY year(cal_date) ORDER BY cal_date), -1)::INT
           AS day_of_stock,
       coalesce(holiday_name, '') AS other
FROM judged
UNION ALL
SELECT * FROM trading_calendar WHERE year(cal_date) NOT IN (SELECT target_year FROM notices)
