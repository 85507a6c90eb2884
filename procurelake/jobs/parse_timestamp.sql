-- Landed timestamp text parsed without zone; bad text gives NULL.
SELECT dump_key, id, CASE WHEN regexp_full_match(issue_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(issue_date AS TIMESTAMP) END AS issue_date_ts, CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(last_updated AS TIMESTAMP) END AS last_updated_ts
FROM issue_bronze_rows
