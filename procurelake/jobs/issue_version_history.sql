-- Validity periods of the landed versions of each issue.
WITH r AS (
    SELECT try_cast(trim(id, ' ') AS BIGINT) AS id, dump_key, quantity, value,
           CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(last_updated AS TIMESTAMP) END AS valid_from
    FROM issue_bronze_rows
), v AS (
    SELECT id, valid_from, quantity, value FROM r WHERE id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY dump_key DESC, quantity DESC NULLS LAST, value DESC NULLS LAST) = 1
)
SELECT id, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, quantity, value
FROM v WINDOW w AS (PARTITION BY id ORDER BY valid_from)
