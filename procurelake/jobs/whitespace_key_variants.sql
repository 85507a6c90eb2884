-- Trimmed codes and order numbers with two or more untrimmed spellings.
WITH v AS (
    SELECT 'supplier_code' AS kind, supplier_code AS value FROM pur_order_daily_main
    UNION ALL SELECT 'supplier_code', supplier_code FROM grn_daily_main
    UNION ALL SELECT 'item_code', item_code FROM pur_order_daily_main
    UNION ALL SELECT 'item_code', item_code FROM grn_daily_main
    UNION ALL SELECT 'item_code', item_code FROM issue_daily_main
    UNION ALL SELECT 'order_number', order_number FROM pur_order_daily_main
    UNION ALL SELECT 'order_number', purchase_order_number FROM grn_daily_main
)
SELECT kind, trim(value, ' ') AS trimmed_value, count(DISTINCT value) AS variants, count(*) AS rows
FROM v WHERE value IS NOT NULL
GROUP BY kind, trim(value, ' ') HAVING count(DISTINCT value) >= 2
