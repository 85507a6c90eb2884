-- Newest cursor per domain, or the start cursor.
SELECT d.domain,
       coalesce(r.ts, TIMESTAMP '1970-01-01 00:00:00') AS last_updated,
       coalesce(r.last_id, 0) AS last_id, r.s3_key
FROM (VALUES ('PUR'), ('GRN'), ('ISSUE')) AS d(domain)
LEFT JOIN (
    SELECT id AS domain, try_cast(date AS TIMESTAMP) AS ts, last_id, s3_key,
           row_number() OVER (PARTITION BY id ORDER BY try_cast(date AS TIMESTAMP) DESC NULLS LAST,
                              last_id DESC) AS rn
    FROM watermark_ledger
) AS r ON r.domain = d.domain AND r.rn = 1
