-- Greatest (stamp, id) of the next 5000-row ISSUE page.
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
page AS (
    SELECT s.id, s.last_updated
    FROM issue_daily_main AS s JOIN cursors AS c ON c.domain = 'ISSUE'
    WHERE s.last_updated > c.ts OR (s.last_updated = c.ts AND s.id > c.last_id)
    ORDER BY s.last_updated, s.id LIMIT 5000
)
SELECT last_updated, id AS last_id FROM page ORDER BY last_updated DESC, id DESC LIMIT 1
