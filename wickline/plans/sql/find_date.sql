-- uses: open_days
WITH taken AS (
    SELECT call_id, cal_date,
           row_number() OVER (PARTITION BY call_id ORDER BY abs(cal_date - on_date))::INT AS step_no
    FROM procedure_calls JOIN open_days ON CASE lower(direction)
        WHEN 'forward' THEN cal_date <= on_date WHEN 'backward' THEN cal_date >= on_date END
    WHERE proc_name = 'find_date' AND (include_today OR cal_date <> on_date)
    QUALIFY step_no <= day_count
)
SELECT call_id, step_no, cal_date, day_of_stock FROM taken JOIN trading_calendar USING (cal_date)
