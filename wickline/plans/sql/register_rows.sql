-- The rows of each listing page's register table.
-- uses: page_rows
SELECT page_id, row_no, cells, regexp_extract_all(cells[1], '[^\s\pZ]+') AS words
FROM page_rows
WHERE page_table = 'listing_pages' AND list_contains(classes, 'h4')
QUALIFY table_no = min(table_no) OVER (PARTITION BY page_id)
