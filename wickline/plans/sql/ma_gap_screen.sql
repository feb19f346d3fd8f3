-- uses: ma_refresh, open_days
WITH screened_days AS (
    SELECT * EXCLUDE (stock_code) FROM procedure_calls JOIN open_days ON cal_date <= on_date
    WHERE proc_name = 'ma_gap_screen'
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY cal_date DESC) <= day_count
),
figures AS (
    SELECT r.stock_code, r.trade_date, MAP {
        'open_price': open_price, 'high_price': high_price, 'low_price': low_price,
        'close_price': close_price, 'volume': volume, 'ma5': r.ma5, 'ma10': r.ma10, 'ma20': r.ma20,
        'ma60': r.ma60, 'ma120': r.ma120, 'ma240': r.ma240, 'k_value': k_value, 'd_value': d_value
    } AS figure
    FROM ma_refresh r JOIN daily_bars USING (bar_id)
),
gaps AS (
    SELECT *, figure[lower(ma1_col)] AS a, figure[lower(ma2_col)] AS b,
           (a - b) / abs(nullif(b, 0)) * 100 AS gap
    FROM screened_days JOIN figures ON trade_date = cal_date
)
SELECT call_id, stock_code FROM gaps
GROUP BY call_id, stock_code
HAVING count(a + b) = count(*) AND bool_or(CASE lower(compare_type)
    WHEN 'above' THEN gap >= percentage WHEN 'below' THEN gap <= -percentage END)
