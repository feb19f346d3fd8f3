-- Every table row of every page, with its table's classes. Decodes the most common entities only.
WITH landed AS (
    SELECT 'holiday_pages' AS page_table, page_id, html FROM holiday_pages
    UNION ALL SELECT 'listing_pages', page_id, html FROM listing_pages
    UNION ALL SELECT 'holdings_pages', page_id, html FROM holdings_pages
),
page_tables AS (
    SELECT page_table, page_id, generate_subscripts(found, 1) - 1 AS table_no, unnest(found) AS body
    FROM (SELECT *, regexp_extract_all(html, '(?is)<table\b.*?</table\s*>') AS found FROM landed)
),
table_rows AS (
    SELECT page_table, page_id, table_no,
           regexp_extract(body, '(?i)^[^>]*\sclass=("[^"]*"|''[^'']*''|[^\s>]+)', 1) AS classes,
           generate_subscripts(found, 1) - 1 AS row_no, unnest(found) AS markup
    FROM (SELECT *, regexp_extract_all(body, '(?is)<tr\b.*?</tr\s*>') AS found FROM page_tables)
)
SELECT page_table, page_id, table_no::INT AS table_no, row_no::INT AS row_no,
       regexp_split_to_array(classes, '[\s"'']') AS classes,
       list_transform(
           regexp_extract_all(markup, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1),
           lambda cell: regexp_replace(cell, '<[^>]*>', '', 'g')
               .replace('&nbsp;', chr(160)).replace('&#160;', chr(160))
               .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
               .regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g')
       ) AS cells
FROM table_rows
