-- Order lines without any receipt on the trimmed keys.
SELECT o.id, o.order_number, o.item_code, o.order_date, o.order_value FROM pur_order_daily_main AS o
WHERE NOT EXISTS (
    SELECT 1 FROM grn_daily_main AS g
    WHERE trim(o.order_number, ' ') = trim(g.purchase_order_number, ' ') AND trim(o.item_code, ' ') = trim(g.item_code, ' '))
