WITH bodies AS (
    SELECT DISTINCT poll_id, stock_code, polled_at, if(json_valid(payload), payload, NULL) AS body
    FROM quote_polls
),
cleaned AS (
    SELECT *, body -> '$.msgArray[0]' AS quote,
           replace(trim(coalesce(quote ->> 'tv', '0'), ' '), '-', '0') AS size,
           list_transform(
               [quote ->> 'z', quote ->> 'y', quote ->> 'o', quote ->> 'h', quote ->> 'l',
                quote ->> 'v'],
               lambda x: trim(replace(replace(x, ',', ''), '-', '0'), ' ')
           ).list_transform(
               lambda x: if(regexp_full_match(x, '\+?(\d+\.?\d*|\.\d+)'), try_cast(x AS DOUBLE), 0)
           ) AS numbers,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN coalesce(len(json_keys(quote)), 0) = 0 THEN 'no_quote'
                WHEN regexp_matches(size, '\D') OR try_cast(size AS BIGINT) IS NULL THEN 'bad_size'
                ELSE 'ok' END AS status
    FROM bodies
),
quotes AS (
    SELECT poll_id, coalesce(quote ->> 't', '00:00:00') AS trade_time,
           try_cast(size AS BIGINT) AS tv, numbers[1] AS z, numbers[2] AS y, numbers[3] AS o,
           numbers[4] AS h, numbers[5] AS l, numbers[6] AS v, if(z = 0, 0, z - y) AS d
    FROM cleaned WHERE status = 'ok'
)
SELECT poll_id, upper(trim(stock_code, ' ')) AS stock_code, polled_at,
       polled_at::DATE AS trade_date, status, quotes.* EXCLUDE (poll_id)
FROM cleaned LEFT JOIN quotes USING (poll_id)
