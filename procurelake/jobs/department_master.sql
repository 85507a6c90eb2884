-- Longest name per department code (ties: greatest text), NULL names last.
WITH p AS (
    SELECT department AS code, department_name AS name FROM pur_order_daily_main WHERE department IS NOT NULL
    UNION ALL SELECT department, department_name FROM grn_daily_main WHERE department IS NOT NULL
    UNION ALL SELECT department_code, department_name FROM issue_daily_main WHERE department_code IS NOT NULL
), r AS (
    SELECT code, name, row_number() OVER (PARTITION BY code ORDER BY length(name) DESC NULLS LAST,
                                          name DESC NULLS LAST) AS rn FROM p
)
SELECT code AS department_code, name AS department_name FROM r WHERE rn = 1 ORDER BY code
