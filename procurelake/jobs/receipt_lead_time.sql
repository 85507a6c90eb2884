-- Order lines with receipts on the trimmed keys: count, first dated receipt, days to it.
WITH g AS (
    SELECT trim(purchase_order_number, ' ') AS ko, trim(item_code, ' ') AS ki, count(*) AS receipts,
           min(grn_date) AS first_grn_date
    FROM grn_daily_main WHERE purchase_order_number IS NOT NULL AND item_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT o.id, o.order_number, o.item_code, o.order_date, g.receipts, g.first_grn_date,
       datediff('day', CAST(o.order_date AS DATE), CAST(g.first_grn_date AS DATE)) AS lead_days
FROM pur_order_daily_main AS o JOIN g ON trim(o.order_number, ' ') = g.ko AND trim(o.item_code, ' ') = g.ki
