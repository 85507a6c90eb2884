-- Longest name per cost code (ties: greatest text), NULL names last.
WITH p AS (
    SELECT cost_project AS code, cost_project_name AS name FROM pur_order_daily_main WHERE cost_project IS NOT NULL
    UNION ALL SELECT cost_project, cost_project_name FROM grn_daily_main WHERE cost_project IS NOT NULL
    UNION ALL SELECT cost_centre_code, cost_name FROM issue_daily_main WHERE cost_centre_code IS NOT NULL
), r AS (
    SELECT code, name, row_number() OVER (PARTITION BY code ORDER BY length(name) DESC NULLS LAST,
                                          name DESC NULLS LAST) AS rn FROM p
)
SELECT code AS cost_code, name AS cost_project_name FROM r WHERE rn = 1 ORDER BY code
