-- (order line, receipt) pairs on trimmed order number and item code; unmatched lines kept.
SELECT o.id AS order_id, g.id AS receipt_id
FROM pur_order_daily_main AS o LEFT JOIN grn_daily_main AS g
  ON trim(o.order_number, ' ') = trim(g.purchase_order_number, ' ') AND trim(o.item_code, ' ') = trim(g.item_code, ' ')
