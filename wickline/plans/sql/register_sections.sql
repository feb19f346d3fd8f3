-- The start and end row of each listing page that has an end row.
-- uses: register_rows
WITH ends AS (
    SELECT page_id, min(row_no) AS end_row
    FROM register_rows JOIN listing_pages USING (page_id)
    WHERE row_no >= 2
      AND contains(cells[1], CASE market_mode WHEN 4 THEN '特別股' WHEN 2 THEN '上市認購(售)權證' END)
    GROUP BY page_id
)
SELECT page_id, end_row, coalesce(
    max(row_no) FILTER (row_no BETWEEN 2 AND end_row AND contains(cells[1], '股票')), 1
) AS start_row
FROM register_rows JOIN ends USING (page_id)
GROUP BY page_id, end_row
