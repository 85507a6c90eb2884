-- Allocated order value per (order line, receipt) pair of the trimmed join.
WITH o AS (
    SELECT *, trim(order_number, ' ') AS ko, trim(item_code, ' ') AS ki,
           id = min(id) OVER (PARTITION BY order_number, item_code) AS first_line
    FROM pur_order_daily_main
), g AS (
    SELECT *, row_number() OVER (PARTITION BY ko, ki ORDER BY grn_date ASC NULLS LAST, id) = 1 AS first_receipt
    FROM (SELECT *, trim(purchase_order_number, ' ') AS ko, trim(item_code, ' ') AS ki FROM grn_daily_main)
    WHERE ko IS NOT NULL AND ki IS NOT NULL
), j AS (
    SELECT o.*, g.id AS receipt_id, g.grn_date, g.grn_number, g.net_amount,
           CASE WHEN o.first_line AND (g.id IS NULL OR g.first_receipt) THEN o.order_value ELSE '0' END AS allocated
    FROM o LEFT JOIN g ON o.ko = g.ko AND o.ki = g.ki
)
SELECT id AS order_id, receipt_id, allocated AS pur_order_value FROM j
