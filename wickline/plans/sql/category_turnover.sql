-- uses: end_of_day_quotes, current_listings
WITH listed AS (
    SELECT stock_code, t, tv, date_trunc('month', trade_date)::DATE AS month_start,
           market_type, category, unnest([0, 1, 2]) AS rollup_level
    FROM end_of_day_quotes LEFT JOIN current_listings USING (stock_code)
)
SELECT month_start, rollup_level,
       if(rollup_level < 2, coalesce(nullif(market_type, ''), 'unknown'), 'all') AS market_type,
       if(rollup_level < 1, coalesce(nullif(category, ''), 'unknown'), 'all') AS category,
       coalesce(sum(t), 0) AS traded_value, coalesce(sum(tv), 0)::BIGINT AS shares,
       count(DISTINCT stock_code) AS stocks,
       traded_value / nullif(sum(traded_value) OVER (PARTITION BY month_start, rollup_level), 0)
           AS value_share
FROM listed GROUP BY 1, 2, 3, 4
