-- Received quantities assigned to order lines, oldest line first.
WITH o AS (
    SELECT row_number() OVER () AS n, id, order_number, item_code, trim(order_number, ' ') AS k, trim(item_code, ' ') AS i, order_date,
           coalesce(CASE WHEN regexp_full_match(trim(order_quantity, ' '), '[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(order_quantity, ' ')::DECIMAL(21, 6) END, 0) AS qty
    FROM pur_order_daily_main
), r AS (
    SELECT id, trim(purchase_order_number, ' ') AS k, trim(item_code, ' ') AS i, grn_date,
           coalesce(CASE WHEN regexp_full_match(trim(challan_qty, ' '), '[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(challan_qty, ' ')::DECIMAL(21, 6) END, 0) AS qty
    FROM grn_daily_main
), line AS (
    SELECT *, sum(qty) OVER (PARTITION BY k, i ORDER BY order_date NULLS LAST, id ROWS UNBOUNDED PRECEDING) AS upto FROM o
), receipt AS (
    SELECT *, sum(qty) OVER (PARTITION BY k, i ORDER BY grn_date NULLS LAST, id ROWS UNBOUNDED PRECEDING) AS upto FROM r WHERE qty > 0
), matched AS (
    SELECT any_value(line.id) AS id, any_value(line.order_number) AS order_number, any_value(line.item_code) AS item_code, any_value(line.qty) AS qty,
           least(any_value(line.qty), greatest(0, coalesce(max(receipt.upto), 0) - any_value(line.upto - line.qty))) AS received,
           min(struct_pack(upto := receipt.upto, day := receipt.grn_date)) FILTER (WHERE receipt.upto >= line.upto) AS filled
    FROM line LEFT JOIN receipt ON line.k = receipt.k AND line.i = receipt.i GROUP BY line.n
)
SELECT id AS order_id, order_number, item_code, qty::DECIMAL(38, 6) AS ordered_qty, received::DECIMAL(38, 6) AS received_qty,
       (qty - received)::DECIMAL(38, 6) AS open_qty, CASE WHEN qty > 0 THEN filled.day END AS completed_on
FROM matched
