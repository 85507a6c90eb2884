-- Longest cost name per issue cost centre, with its length.
WITH r AS (
    SELECT cost_centre_code, cost_name, row_number() OVER (
        PARTITION BY cost_centre_code ORDER BY length(cost_name) DESC NULLS LAST, cost_name DESC NULLS LAST) AS rn
    FROM issue_daily_main WHERE cost_centre_code IS NOT NULL
)
SELECT cost_centre_code, cost_name, length(cost_name) AS name_length FROM r WHERE rn = 1
