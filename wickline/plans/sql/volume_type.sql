-- uses: clean_calls, volume_type_all
SELECT call_id,
       if(on_date IN (SELECT cal_date FROM open_days), coalesce(v.volume_type, 0), 99)
           AS volume_type
FROM clean_calls c LEFT JOIN volume_type_all v
    ON v.stock_code = c.stock_code AND trade_date = on_date AND compare_with = day_count
WHERE proc_name = 'volume_type'
