-- One whole row per (category, item): longest category name, then longest item name.
WITH rows AS (
    SELECT item_category_code AS c, item_category_name AS cn, item_code AS i, item_name AS n FROM issue_daily_main
    WHERE item_category_code IS NOT NULL AND item_code IS NOT NULL
    UNION ALL SELECT item_category_code, item_category_name, item_code, item_name FROM pur_order_daily_main
    WHERE item_category_code IS NOT NULL AND item_code IS NOT NULL
    UNION ALL SELECT item_ctag_code, item_ctag_name, item_code, item_name FROM grn_daily_main
    WHERE item_ctag_code IS NOT NULL AND item_code IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY c, i ORDER BY length(cn) DESC NULLS LAST, length(n) DESC NULLS LAST,
                                 cn DESC NULLS LAST, n DESC NULLS LAST) AS rn FROM rows
)
SELECT c AS item_category_code, cn AS item_category_name, i AS item_code, n AS item_name
FROM r WHERE rn = 1 ORDER BY c, i
