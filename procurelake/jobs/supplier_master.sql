-- Longest name per supplier code of orders and receipts (ties: greatest text).
WITH p AS (
    SELECT supplier_code AS code, supplier_name AS name FROM pur_order_daily_main WHERE supplier_code IS NOT NULL
    UNION ALL SELECT supplier_code, supplier_name FROM grn_daily_main WHERE supplier_code IS NOT NULL
), r AS (
    SELECT code, name, row_number() OVER (PARTITION BY code ORDER BY length(name) DESC NULLS LAST,
                                          name DESC NULLS LAST) AS rn FROM p
)
SELECT code AS supplier_code, name AS supplier_name FROM r WHERE rn = 1 ORDER BY code
