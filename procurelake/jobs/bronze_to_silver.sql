-- Rows one transform run over all landed files appends: newest version per id, typed.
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
)
SELECT try_cast(trim(id, ' ') AS BIGINT) AS id, CASE WHEN regexp_full_match(issue_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(issue_date AS TIMESTAMP) END AS issue_date, item_code, quantity, value,
       ts AS last_updated, strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month,
       item_category_code, item_category_name, department_code, department_name, cost_centre_code,
       cost_name, item_name, um, rate
FROM latest
