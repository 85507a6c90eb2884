-- First 100 receipt rows in cursor order, numbered.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY last_updated ASC NULLS LAST, id) AS page_pos, id, last_updated
    FROM grn_daily_main
) WHERE page_pos <= 100
