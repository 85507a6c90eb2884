-- Rows read through each alias after a full load: every source row once.
SELECT 'pur_order_daily_main' AS alias, count(*) AS rows FROM pur_order_daily_main
UNION ALL SELECT 'grn_daily_main', count(*) FROM grn_daily_main
UNION ALL SELECT 'issue_daily_main', count(*) FROM issue_daily_main
