-- uses: candlestick_all
WITH triples AS (
    SELECT up_down AS first_class, lead(up_down) OVER by_date AS second_class,
           lead(up_down, 2) OVER by_date AS next_class
    FROM candlestick_all
    WINDOW by_date AS (PARTITION BY stock_code ORDER BY trade_date)
)
SELECT *, count(*) AS occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY first_class, second_class) AS share
FROM triples
WHERE first_class <> 99 AND second_class <> 99 AND next_class <> 99
GROUP BY first_class, second_class, next_class
