-- uses: ma_gap_screen, volume_type_all, open_days
WITH taken AS (
    SELECT call_id, cal_date FROM procedure_calls JOIN open_days ON cal_date <= on_date
    WHERE proc_name = 'ma_gap_screen'
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY cal_date DESC) <= day_count
),
classed AS (
    SELECT call_id, s.stock_code, cal_date, coalesce(volume_type, 0) AS class
    FROM ma_gap_screen s JOIN taken USING (call_id)
    LEFT JOIN (FROM volume_type_all WHERE compare_with = 20) v
        ON v.stock_code = s.stock_code AND trade_date = cal_date
)
SELECT call_id, stock_code, min(cal_date) AS first_date, max(cal_date) AS last_date,
       count(*)::INT AS days, (count(*) FILTER (class > 0))::INT AS heavy_days,
       (count(*) FILTER (class < 0))::INT AS light_days,
       arg_max(class, cal_date) AS last_volume_type
FROM classed
GROUP BY call_id, stock_code
