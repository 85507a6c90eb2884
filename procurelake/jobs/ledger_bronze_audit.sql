-- Landed issue files against ISSUE ledger records.
WITH files AS (
    SELECT file, n, ts, idn FROM (
        SELECT dump_key AS file, count(*) OVER (PARTITION BY dump_key) AS n, ts, idn,
               row_number() OVER (PARTITION BY dump_key ORDER BY ts DESC NULLS LAST, idn DESC NULLS LAST) AS rn
        FROM (SELECT dump_key, CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(last_updated AS TIMESTAMP) END AS ts, try_cast(trim(id, ' ') AS BIGINT) AS idn
              FROM issue_bronze_rows)
    ) WHERE rn = 1
), recs AS (
    SELECT * FROM (
        SELECT s3_key, record_count, try_cast(date AS TIMESTAMP) AS rts, last_id,
               row_number() OVER (PARTITION BY s3_key ORDER BY try_cast(date AS TIMESTAMP) DESC NULLS LAST,
                                  last_id DESC, record_count DESC) AS rn
        FROM watermark_ledger WHERE id = 'ISSUE'
    ) WHERE rn = 1
)
SELECT coalesce(f.file, r.s3_key) AS file, f.n AS landed_rows, r.record_count,
       CASE WHEN r.s3_key IS NULL THEN 'no_record' WHEN f.file IS NULL THEN 'no_file'
            WHEN f.n <> r.record_count THEN 'count_mismatch' ELSE 'ok' END AS status,
       CASE WHEN f.file IS NOT NULL AND r.s3_key IS NOT NULL
            THEN coalesce(r.rts = f.ts AND r.last_id = f.idn, false) END AS cursor_ok
FROM files AS f FULL JOIN recs AS r ON f.file = r.s3_key
