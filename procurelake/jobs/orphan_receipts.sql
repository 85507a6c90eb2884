-- Receipt lines that no order line matches on the trimmed keys.
SELECT g.id, g.purchase_order_number, g.item_code, g.grn_date FROM grn_daily_main AS g
WHERE NOT EXISTS (
    SELECT 1 FROM pur_order_daily_main AS o
    WHERE trim(o.order_number, ' ') = trim(g.purchase_order_number, ' ') AND trim(o.item_code, ' ') = trim(g.item_code, ' '))
