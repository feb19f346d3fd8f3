-- uses: official_rows, end_of_day_quotes
WITH source AS (
    SELECT stock_code, trade_date, struct_pack(tv, t, o, h, l, c, d, v) AS fetched
    FROM official_rows
),
target AS (
    SELECT stock_code, trade_date, struct_pack(tv, t, o, h, l, c, d, v) AS held
    FROM end_of_day_quotes
)
SELECT stock_code, trade_date, unnest(coalesce(fetched, held)),
       CASE WHEN held IS NULL THEN 'inserted' WHEN fetched IS NULL THEN 'kept'
            WHEN fetched IS NOT DISTINCT FROM held THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM source FULL JOIN target USING (stock_code, trade_date)
