-- uses: page_rows
WITH named AS (
    SELECT page_id, target_year, row_number() OVER in_page AS place,
           regexp_extract(cells[1], '([0-9]{1,2})月([0-9]{1,2})日', ['m', 'd']) AS said,
           coalesce(last_value(nullif(cells[2], '') IGNORE NULLS) OVER in_page, '') AS holiday_name
    FROM page_rows JOIN holiday_pages USING (page_id)
    WHERE page_table = 'holiday_pages' AND len(cells) >= 2
    WINDOW in_page AS (PARTITION BY page_id ORDER BY table_no, row_no)
),
dated AS (
    SELECT *, try_cast(concat_ws('-', target_year, said.m, said.d) AS DATE) AS cal_date
    FROM named WHERE said.m <> ''
)
SELECT page_id, target_year, cal_date, arg_max(holiday_name, place) AS holiday_name,
       cal_date IS NOT DISTINCT FROM (
           SELECT first(s.cal_date ORDER BY s.place) FROM dated s
           WHERE s.page_id = dated.page_id AND contains(s.holiday_name, '農曆春節前最後交易日')
       ) AS last_session
FROM dated
WHERE cal_date IS NOT NULL
GROUP BY page_id, target_year, cal_date
