-- Supplier codes numbered in code-point order.
SELECT row_number() OVER (ORDER BY supplier_code) AS pos, supplier_code FROM (
    SELECT supplier_code FROM pur_order_daily_main WHERE supplier_code IS NOT NULL
    UNION SELECT supplier_code FROM grn_daily_main WHERE supplier_code IS NOT NULL
)
