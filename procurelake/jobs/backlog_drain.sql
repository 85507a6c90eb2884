-- Receipt rows after the GRN cursor cut into 5000-row pages, with each page's cursor.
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
), pending AS (
    SELECT s.id, s.last_updated, row_number() OVER (ORDER BY s.last_updated, s.id) AS rn
    FROM grn_daily_main AS s JOIN cursors AS c ON c.domain = 'GRN'
    WHERE s.last_updated > c.ts OR (s.last_updated = c.ts AND s.id > c.last_id)
)
SELECT (rn - 1) // 5000 + 1 AS page_no, count(*) AS rows_in_page,
       max(last_updated) AS last_updated, arg_max(id, rn) AS last_id
FROM pending GROUP BY (rn - 1) // 5000 + 1
