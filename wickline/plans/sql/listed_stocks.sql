-- The stocks in each listing page's section.
-- uses: register_sections
SELECT page_id, row_no, fetched_at, words[1] AS stock_code, words[2] AS stock_name,
       cells[4] AS market_type, cells[5] AS category
FROM register_rows JOIN register_sections USING (page_id) JOIN listing_pages USING (page_id)
WHERE row_no > start_row AND row_no < end_row AND len(cells) >= 5 AND len(words) >= 2
