-- Per domain: newest cursor, newest source stamp, and the gap in whole seconds.
WITH cursors AS (
    SELECT d.domain, coalesce(r.ts, TIMESTAMP '1970-01-01 00:00:00') AS ts
    FROM (VALUES ('PUR'), ('GRN'), ('ISSUE')) AS d(domain)
    LEFT JOIN (
        SELECT id AS domain, try_cast(date AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY try_cast(date AS TIMESTAMP) DESC NULLS LAST,
                                  last_id DESC) AS rn
        FROM watermark_ledger
    ) AS r ON r.domain = d.domain AND r.rn = 1
), newest AS (
    SELECT 'PUR' AS domain, max(last_updated) AS s FROM pur_order_daily_main
    UNION ALL SELECT 'GRN', max(last_updated) FROM grn_daily_main
    UNION ALL SELECT 'ISSUE', max(last_updated) FROM issue_daily_main
)
SELECT c.domain, c.ts AS cursor_ts, n.s AS newest_source_ts,
       CAST(floor((epoch_us(n.s) - epoch_us(c.ts)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM cursors AS c JOIN newest AS n ON n.domain = c.domain
