-- Row count of each gold view: distinct codes per master list, join rows for pur_grn.
WITH cost AS (
    SELECT cost_project AS c FROM pur_order_daily_main UNION SELECT cost_project FROM grn_daily_main
    UNION SELECT cost_centre_code FROM issue_daily_main
), dept AS (
    SELECT department AS c FROM pur_order_daily_main UNION SELECT department FROM grn_daily_main
    UNION SELECT department_code FROM issue_daily_main
), item AS (
    SELECT item_category_code AS c, item_code AS i FROM issue_daily_main
    UNION SELECT item_category_code, item_code FROM pur_order_daily_main
    UNION SELECT item_ctag_code, item_code FROM grn_daily_main
), sup AS (
    SELECT supplier_code AS c FROM pur_order_daily_main UNION SELECT supplier_code FROM grn_daily_main
)
SELECT 'cost_master_main' AS view_name, count(c) AS rows FROM cost
UNION ALL SELECT 'department_master_main', count(c) FROM dept
UNION ALL SELECT 'item_master_main', count(*) FROM item WHERE c IS NOT NULL AND i IS NOT NULL
UNION ALL SELECT 'pur_grn', count(*) FROM pur_order_daily_main AS o LEFT JOIN grn_daily_main AS g
    ON trim(o.order_number, ' ') = trim(g.purchase_order_number, ' ') AND trim(o.item_code, ' ') = trim(g.item_code, ' ')
UNION ALL SELECT 'supplier_master_main', count(c) FROM sup
