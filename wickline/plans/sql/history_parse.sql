WITH arrays AS (
    SELECT *, if(json_valid(payload), payload, NULL) -> '$.data[*]' AS items FROM history_responses
),
data_rows AS (
    SELECT fetch_id, generate_subscripts(items, 1)::INT AS row_no,
           upper(trim(stock_code, ' ')) AS stock_code, fetched_at, unnest(items) AS item
    FROM arrays
),
cleaned AS (
    SELECT *, list_transform((item ->> '$[*]')[1:9], lambda x: trim(x, ' ')) AS cells,
           list_transform(cells, lambda x: replace(x, ',', '')) AS bare,
           list_transform(bare, lambda x: if(regexp_matches(x, '\D'), NULL, try_cast(x AS BIGINT)))
               AS counts,
           list_transform(bare, lambda x: replace(x, '-', '0')).list_transform(
               lambda x: if(regexp_full_match(x, '\+?(\d+\.?\d*|\.\d+)'), try_cast(x AS DOUBLE), 0)
           ) AS numbers,
           regexp_extract(cells[1], '^([0-9]{1,3})/([0-9]{1,2})/([0-9]{1,2})$', ['y', 'm', 'd'])
               AS said,
           try(make_date(said['y']::INT + 1911, said['m']::INT, said['d']::INT)) AS trade_date,
           CASE WHEN coalesce(list_count(cells), 0) < 9 THEN 'short'
                WHEN trade_date IS NULL THEN 'bad_date'
                WHEN counts[2] IS NULL OR counts[9] IS NULL THEN 'bad_count'
                ELSE 'ok' END AS status
    FROM data_rows
),
figures AS (
    SELECT fetch_id, row_no, trade_date, counts[2] AS tv, numbers[3] AS t, numbers[4] AS o,
           numbers[5] AS h, numbers[6] AS l, numbers[7] AS c, numbers[8] AS d,
           counts[9]::DOUBLE AS v,
           try_cast(regexp_extract(bare[8], '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS signed_d
    FROM cleaned WHERE status = 'ok'
)
SELECT fetch_id, row_no, stock_code, fetched_at, status, figures.* EXCLUDE (fetch_id, row_no)
FROM cleaned LEFT JOIN figures USING (fetch_id, row_no)
