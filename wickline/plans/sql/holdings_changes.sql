-- uses: top_holdings
WITH members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY fetched_at, page_id) AS turn,
           page_id, fetched_at, stock_code
    FROM top_holdings
),
moves AS (
    (SELECT turn, stock_code, 'entered' AS movement FROM members
     EXCEPT SELECT turn + 1, stock_code, 'entered' FROM members)
    UNION ALL
    (SELECT turn + 1, stock_code, 'left' FROM members
     EXCEPT SELECT turn, stock_code, 'left' FROM members)
)
SELECT page_id, fetched_at, stock_code, movement
FROM moves JOIN (SELECT DISTINCT turn, page_id, fetched_at FROM members) USING (turn)
