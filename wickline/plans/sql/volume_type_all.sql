-- uses: current_bars, open_days
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY trade_date) AS bar_no,
           row_number() OVER (PARTITION BY stock_code ORDER BY volume DESC NULLS LAST, trade_date)
               AS overall_rank
    FROM current_bars
),
ranked AS (
    SELECT b.stock_code, b.trade_date, n, count(*)::INT AS volume_rank
    FROM (SELECT *, unnest((SELECT list(compare_with) FROM volume_thresholds)) AS n FROM numbered) b
    JOIN numbered e ON e.stock_code = b.stock_code AND b.bar_no - e.bar_no BETWEEN 0 AND n - 1
                   AND e.overall_rank <= b.overall_rank
    GROUP BY 1, 2, 3
)
SELECT stock_code, trade_date, compare_with, volume_rank, CASE
    WHEN trade_date NOT IN (SELECT cal_date FROM open_days) THEN 99
    WHEN volume_rank <= n * very_high_volume THEN 2
    WHEN volume_rank <= n * high_volume THEN 1
    WHEN volume_rank >= n - n * very_low_volume THEN -2
    WHEN volume_rank >= n - n * low_volume THEN -1
    ELSE 0 END AS volume_type
FROM ranked JOIN volume_thresholds ON compare_with = n
