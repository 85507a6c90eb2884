-- Each order line's value beside the net amounts received on its trimmed order number and item code.
WITH r AS (
    SELECT trim(purchase_order_number, ' ') AS o, trim(item_code, ' ') AS i,
           CASE WHEN regexp_full_match(trim(net_amount, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(net_amount, ' ')::DECIMAL(21, 6) END AS net
    FROM grn_daily_main
), received AS (
    SELECT o, i, count(*) AS receipts, sum(net) AS net, count(*) FILTER (net IS NULL) AS unreadable FROM r GROUP BY o, i
), p AS (
    SELECT id, order_number, item_code, trim(order_number, ' ') AS o, trim(item_code, ' ') AS i,
           CASE WHEN regexp_full_match(trim(order_value, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(order_value, ' ')::DECIMAL(21, 6) END AS order_value
    FROM pur_order_daily_main
)
SELECT p.id AS order_id, order_number, item_code, order_value, coalesce(receipts, 0) AS receipts,
       coalesce(net, 0) AS received_value, coalesce(unreadable, 0) AS unreadable_receipts,
       order_value - coalesce(net, 0) AS difference,
       CASE WHEN p.o IS NULL OR p.i IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY p.o, p.i) END AS sharing_lines
FROM p LEFT JOIN received ON p.o = received.o AND p.i = received.i
