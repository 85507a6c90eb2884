-- Item rows whose category code and item code are both present.
SELECT 'PUR' AS domain, id, item_category_code AS category_code, item_code FROM pur_order_daily_main
WHERE item_category_code IS NOT NULL AND item_code IS NOT NULL
UNION ALL SELECT 'GRN', id, item_ctag_code, item_code FROM grn_daily_main
WHERE item_ctag_code IS NOT NULL AND item_code IS NOT NULL
UNION ALL SELECT 'ISSUE', id, item_category_code, item_code FROM issue_daily_main
WHERE item_category_code IS NOT NULL AND item_code IS NOT NULL
