-- Ledger cursor text parsed and printed back in ISO form and as an export stamp.
SELECT id, date, last_id, try_cast(date AS TIMESTAMP) AS cursor_ts,
       CASE WHEN microsecond(try_cast(date AS TIMESTAMP)) % 1000000 = 0
            THEN strftime(try_cast(date AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(try_cast(date AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%f') END AS cursor_text,
       strftime(try_cast(date AS TIMESTAMP), '%Y%m%dT%H%M%S') AS export_stamp
FROM watermark_ledger
