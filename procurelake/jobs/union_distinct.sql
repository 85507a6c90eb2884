-- Distinct supplier (code, name) pairs of orders and receipts.
SELECT supplier_code, supplier_name FROM pur_order_daily_main WHERE supplier_code IS NOT NULL
UNION SELECT supplier_code, supplier_name FROM grn_daily_main WHERE supplier_code IS NOT NULL
