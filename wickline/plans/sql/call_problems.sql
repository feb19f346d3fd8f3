-- uses: open_days
WITH known AS (
    SELECT *, ['open_price', 'high_price', 'low_price', 'close_price', 'volume', 'ma5', 'ma10',
               'ma20', 'ma60', 'ma120', 'ma240', 'k_value', 'd_value'] AS figures,
           proc_name IN ('data_by_date_range', 'avg_price', 'kd_cross') AS ranged,
           proc_name IN ('volume_type', 'find_date', 'ma_gap_screen') AS counted,
           proc_name = 'ma_gap_screen' AS screens
    FROM procedure_calls
),
checked AS (
    SELECT call_id, proc_name,
           NOT (ranged OR counted OR proc_name = 'candlestick') AS unknown_routine,
           CASE WHEN ranged THEN stock_code || start_date || end_date
                WHEN proc_name = 'candlestick' THEN stock_code || on_date
                WHEN proc_name = 'volume_type' THEN stock_code || on_date || day_count
                WHEN proc_name = 'find_date' THEN direction || on_date || day_count
                WHEN screens
                THEN ma1_col || ma2_col || on_date || day_count || percentage || compare_type
                ELSE '' END IS NULL AS missing_argument,
           ranged AND end_date < start_date AS reversed_range,
           counted AND day_count < 1 AS day_count_below_1,
           proc_name = 'find_date' AND lower(direction) NOT IN ('forward', 'backward')
               AS invalid_direction,
           screens AND NOT (lower(ma1_col) IN figures AND lower(ma2_col) IN figures)
               AS unknown_column,
           screens AND lower(compare_type) NOT IN ('above', 'below') AS unknown_type,
           proc_name = 'volume_type' AND on_date IS NOT NULL
               AND on_date NOT IN (SELECT cal_date FROM open_days) AS not_a_trading_day
    FROM known
)
SELECT call_id, proc_name, problem
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (call_id, proc_name)) INTO NAME problem VALUE applies)
WHERE applies
