-- uses: page_rows
SELECT page_table, page_id, table_no, row_no, cells FROM page_rows
