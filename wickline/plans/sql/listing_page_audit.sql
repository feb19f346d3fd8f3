-- uses: listed_stocks
SELECT page_id,
       CASE WHEN market_mode NOT IN (2, 4) THEN 'unknown_mode'
            WHEN page_id NOT IN (SELECT page_id FROM register_rows) THEN 'no_table'
            WHEN end_row IS NULL THEN 'no_end'
            WHEN start_row = 1 AND page_id NOT IN (
                SELECT page_id FROM register_rows WHERE row_no = 1 AND contains(cells[1], '股票')
            ) THEN 'no_start'
            ELSE 'ok' END AS status,
       start_row, end_row,
       coalesce(stocks, 0)::INT AS stock_rows,
       greatest(end_row - start_row - 1 - stock_rows, 0)::INT AS rejected_rows
FROM listing_pages
LEFT JOIN register_sections USING (page_id)
LEFT JOIN (SELECT page_id, count(*) AS stocks FROM listed_stocks GROUP BY page_id) USING (page_id)
