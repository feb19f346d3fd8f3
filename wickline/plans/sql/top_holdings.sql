-- uses: page_rows
WITH holdings_table AS (
    SELECT * FROM page_rows
    WHERE page_table = 'holdings_pages' AND list_contains(classes, 'cm-table__table')
    QUALIFY table_no = min(table_no) OVER (PARTITION BY page_id)
)
SELECT page_id, fetched_at, row_no AS holding_rank, cells[1] AS stock_code
FROM holdings_table JOIN holdings_pages USING (page_id)
WHERE row_no BETWEEN 1 AND 10 AND len(cells) > 0
