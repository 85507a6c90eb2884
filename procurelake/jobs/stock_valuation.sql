-- Receipts still in stock, first in, first out.
WITH used AS (
    SELECT trim(item_code, ' ') AS item_code, um, sum(CASE WHEN regexp_full_match(trim(quantity, ' '), '[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(quantity, ' ')::DECIMAL(21, 6) END) AS qty
    FROM issue_daily_main WHERE item_code IS NOT NULL GROUP BY ALL
), r AS (
    SELECT id AS grn_id, trim(item_code, ' ') AS item_code, um, grn_date,
           coalesce(CASE WHEN regexp_full_match(trim(challan_qty, ' '), '[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(challan_qty, ' ')::DECIMAL(21, 6) END, 0) AS qty,
           (CASE WHEN regexp_full_match(trim(rate, ' '), '[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(rate, ' ')::DECIMAL(21, 6) END)::DOUBLE
           * (CASE WHEN regexp_full_match(trim(exchange_rate, ' '), '[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(exchange_rate, ' ')::DECIMAL(21, 6) END)::DOUBLE AS price
    FROM grn_daily_main WHERE item_code IS NOT NULL
), s AS (
    SELECT r.*, least(r.qty, greatest(0, sum(r.qty) OVER (PARTITION BY r.item_code, r.um ORDER BY grn_date NULLS LAST, grn_id
                                                          ROWS UNBOUNDED PRECEDING) - coalesce(used.qty, 0))) AS remaining_qty
    FROM r LEFT JOIN used ON r.item_code = used.item_code AND r.um IS NOT DISTINCT FROM used.um
)
SELECT grn_id, item_code, um, grn_date, remaining_qty, remaining_qty::DOUBLE * price AS stock_value FROM s WHERE remaining_qty > 0
