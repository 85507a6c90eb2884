-- Per domain: does anything wait after its cursor, and how many rows.
WITH cursors AS (
    SELECT d.domain,
           coalesce(r.ts, TIMESTAMP '1970-01-01 00:00:00') AS ts,
           coalesce(r.last_id, 0) AS last_id
    FROM (VALUES ('PUR'), ('GRN'), ('ISSUE')) AS d(domain)
    LEFT JOIN (
        SELECT id AS domain, try_cast(date AS TIMESTAMP) AS ts, last_id,
               row_number() OVER (PARTITION BY id ORDER BY try_cast(date AS TIMESTAMP) DESC NULLS LAST,
                                  last_id DESC) AS rn
        FROM watermark_ledger
    ) AS r ON r.domain = d.domain AND r.rn = 1
),
src AS (
    SELECT 'PUR' AS domain, id, last_updated FROM pur_order_daily_main
    UNION ALL SELECT 'GRN', id, last_updated FROM grn_daily_main
    UNION ALL SELECT 'ISSUE', id, last_updated FROM issue_daily_main
),
pending AS (
    SELECT s.* FROM src AS s JOIN cursors AS c ON s.domain = c.domain
    WHERE s.last_updated > c.ts OR (s.last_updated = c.ts AND s.id > c.last_id)
)
SELECT c.domain, count(p.id) > 0 AS has_new_data, count(p.id) AS pending_rows
FROM cursors AS c LEFT JOIN pending AS p ON p.domain = c.domain
GROUP BY c.domain
