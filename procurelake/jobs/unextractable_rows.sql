-- Source rows a cursor run never picks up: NULL stamps and stamps before 1970.
WITH src AS (
    SELECT 'PUR' AS domain, id, last_updated FROM pur_order_daily_main
    UNION ALL SELECT 'GRN', id, last_updated FROM grn_daily_main
    UNION ALL SELECT 'ISSUE', id, last_updated FROM issue_daily_main
)
SELECT domain, id,
       CASE WHEN last_updated IS NULL THEN 'null_stamp' ELSE 'before_start' END AS reason,
       last_updated
FROM src WHERE last_updated IS NULL OR last_updated < TIMESTAMP '1970-01-01 00:00:00'
