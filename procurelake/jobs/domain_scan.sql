-- Every order line with the domain name.
SELECT 'PUR' AS domain, id, last_updated, * EXCLUDE (id, last_updated) FROM pur_order_daily_main
