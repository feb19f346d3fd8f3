-- uses: history_parse
SELECT fetch_id, row_no, stock_code, fetched_at, status AS reason
FROM history_parse WHERE status <> 'ok'
UNION ALL
SELECT fetch_id, NULL, upper(trim(stock_code, ' ')), fetched_at,
       if(json_type(if(json_valid(payload), payload, NULL)) = 'OBJECT', 'no_data', 'unreadable')
FROM history_responses ANTI JOIN history_parse USING (fetch_id)
