-- Business keys of order lines shared by two or more rows, keys with a NULL part exempt.
SELECT order_date, item_code, order_number, department, cost_project, count(*) AS rows
FROM pur_order_daily_main
WHERE order_date IS NOT NULL AND item_code IS NOT NULL AND order_number IS NOT NULL
  AND department IS NOT NULL AND cost_project IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
