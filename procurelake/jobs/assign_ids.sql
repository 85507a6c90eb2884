-- New ids after the largest existing id, in (submitted_at, change_id) order.
WITH changes AS (
    SELECT DISTINCT ON (change_id) * FROM pur_order_changes ORDER BY change_id
), checked AS (
    SELECT c.*, lower(trim(c.change_kind, ' ')) AS kind,
           CASE WHEN lower(trim(c.change_kind, ' ')) NOT IN ('update', 'insert') THEN 'unknown_kind'
                WHEN lower(trim(c.change_kind, ' ')) = 'update' AND c.id IS NULL THEN 'missing_id'
                WHEN lower(trim(c.change_kind, ' ')) = 'update' AND k.id IS NULL THEN 'unknown_id'
                WHEN lower(trim(c.change_kind, ' ')) = 'insert' AND c.id IS NOT NULL THEN 'insert_with_id'
                WHEN c.order_date IS NOT NULL AND NOT coalesce(
                     regexp_full_match(c.order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                     AND try_cast(c.order_date AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_date'
                WHEN greatest(coalesce(length(supplier_code),  0), coalesce(length(supplier_name),  0), coalesce(length(item_category_code),  0), coalesce(length(item_category_name),  0), coalesce(length(item_code),  0), coalesce(length(item_name),  0), coalesce(length(um),  0), coalesce(length(order_number),  0), coalesce(length(entered_by_name),  0), coalesce(length(indent_number),  0), coalesce(length(department),  0), coalesce(length(department_name),  0), coalesce(length(cost_project),  0), coalesce(length(cost_project_name),  0), coalesce(length(currency_code),  0), coalesce(length(currency_name),  0), coalesce(length(exchange_rate),  0), coalesce(length(stock_type_name),  0), coalesce(length(order_value),  0), coalesce(length(order_quantity),  0), coalesce(length(bal_qty),  0), coalesce(length(rate),  0)) > 255 THEN 'too_long' END AS reason
    FROM changes AS c LEFT JOIN (SELECT DISTINCT id FROM pur_order_daily_main) AS k ON k.id = c.id
)
SELECT change_id,
       (SELECT max(id) FROM pur_order_daily_main) + row_number() OVER (ORDER BY submitted_at, change_id) AS id
FROM checked WHERE reason IS NULL AND kind = 'insert'
