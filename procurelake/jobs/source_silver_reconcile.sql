-- Source issue rows against the newest landed version of each id.
WITH latest AS (
    SELECT * FROM (
        SELECT *, CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(last_updated AS TIMESTAMP) END AS ts,
               row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(last_updated AS TIMESTAMP) END DESC NULLS LAST,
                   issue_date DESC NULLS LAST, item_category_code DESC NULLS LAST, item_category_name DESC NULLS LAST,
                   department_code DESC NULLS LAST, department_name DESC NULLS LAST, item_code DESC NULLS LAST,
                   cost_centre_code DESC NULLS LAST, cost_name DESC NULLS LAST, item_name DESC NULLS LAST,
                   um DESC NULLS LAST, quantity DESC NULLS LAST, rate DESC NULLS LAST, value DESC NULLS LAST,
                   last_updated DESC NULLS LAST) AS rn
        FROM issue_bronze_rows
    ) WHERE rn = 1
), state AS (
    SELECT try_cast(trim(id, ' ') AS BIGINT) AS id, ts FROM latest
)
SELECT coalesce(s.id, v.id) AS id,
       CASE WHEN v.id IS NULL THEN 'missing_in_silver' WHEN s.id IS NULL THEN 'missing_in_source'
            WHEN s.last_updated IS NULL OR v.ts IS NULL THEN 'stale'
            WHEN s.last_updated = v.ts THEN 'in_sync'
            WHEN v.ts < s.last_updated THEN 'stale' ELSE 'newer_in_silver' END AS status,
       s.last_updated AS source_last_updated, v.ts AS silver_last_updated
FROM issue_daily_main AS s FULL JOIN state AS v ON s.id = v.id
