-- Master-list codes carrying two or more distinct names.
WITH p AS (
    SELECT 'supplier' AS kind, supplier_code AS code, supplier_name AS name FROM pur_order_daily_main
    UNION ALL SELECT 'supplier', supplier_code, supplier_name FROM grn_daily_main
    UNION ALL SELECT 'department', department, department_name FROM pur_order_daily_main
    UNION ALL SELECT 'department', department, department_name FROM grn_daily_main
    UNION ALL SELECT 'department', department_code, department_name FROM issue_daily_main
    UNION ALL SELECT 'cost', cost_project, cost_project_name FROM pur_order_daily_main
    UNION ALL SELECT 'cost', cost_project, cost_project_name FROM grn_daily_main
    UNION ALL SELECT 'cost', cost_centre_code, cost_name FROM issue_daily_main
    UNION ALL SELECT 'item', item_code, item_name FROM pur_order_daily_main
    UNION ALL SELECT 'item', item_code, item_name FROM grn_daily_main
    UNION ALL SELECT 'item', item_code, item_name FROM issue_daily_main
)
SELECT kind, code, count(DISTINCT name) AS names_seen, max(length(name)) AS longest_length
FROM p WHERE code IS NOT NULL AND name IS NOT NULL
GROUP BY kind, code HAVING count(DISTINCT name) >= 2
