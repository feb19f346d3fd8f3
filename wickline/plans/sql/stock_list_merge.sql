-- uses: stock_list_load, current_listings
WITH source AS (
    SELECT stock_code, struct_pack(stock_name, market_type, category, is_top_holding) AS fetched
    FROM stock_list_load JOIN listing_pages USING (page_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY stock_code ORDER BY fetched_at DESC, page_id DESC, row_no DESC
    )
),
target AS (
    SELECT stock_code, struct_pack(stock_name, market_type, category, is_top_holding) AS held
    FROM current_listings
)
SELECT stock_code, unnest(coalesce(fetched, held)),
       CASE WHEN held IS NULL THEN 'inserted' WHEN fetched IS NULL THEN 'kept'
            WHEN fetched IS NOT DISTINCT FROM held THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM source FULL JOIN target USING (stock_code)
