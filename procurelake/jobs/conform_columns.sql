-- Each domain's columns under the shared names.
SELECT 'PUR' AS domain, id, cost_project AS cost_code, cost_project_name AS cost_name, department AS department_code,
       department_name, item_category_code AS category_code, item_category_name AS category_name, item_code, item_name,
       order_number, supplier_code, supplier_name FROM pur_order_daily_main
UNION ALL
SELECT 'GRN', id, cost_project, cost_project_name, department, department_name, item_ctag_code, item_ctag_name,
       item_code, item_name, purchase_order_number, supplier_code, supplier_name FROM grn_daily_main
UNION ALL
SELECT 'ISSUE', id, cost_centre_code, cost_name, department_code, department_name, item_category_code,
       item_category_name, item_code, item_name, NULL, NULL, NULL FROM issue_daily_main
