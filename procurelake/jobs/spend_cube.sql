-- Order spend by supplier, item category and month, with every subtotal.
WITH lines AS (
    SELECT supplier_code, item_category_code, date_trunc('month', order_date)::DATE AS month, order_number,
           (CASE WHEN regexp_full_match(trim(order_value, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(order_value, ' ')::DECIMAL(21, 6) END)::DOUBLE
           * (CASE WHEN regexp_full_match(trim(exchange_rate, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(exchange_rate, ' ')::DECIMAL(21, 6) END)::DOUBLE AS spend
    FROM pur_order_daily_main
)
SELECT supplier_code, item_category_code, month, grouping(supplier_code) = 1 AS all_suppliers,
       grouping(item_category_code) = 1 AS all_categories, grouping(month) = 1 AS all_months,
       count(*) AS lines, count(DISTINCT order_number) AS orders, coalesce(sum(spend), 0) AS spend
FROM lines GROUP BY CUBE (supplier_code, item_category_code, month)
