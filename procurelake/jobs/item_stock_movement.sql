-- Quantity received and issued per item, unit and month, and the running balance.
WITH moves AS (
    SELECT trim(item_code, ' ') AS item_code, um, date_trunc('month', grn_date)::DATE AS month,
           CASE WHEN regexp_full_match(trim(challan_qty, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(challan_qty, ' ')::DECIMAL(21, 6) END AS received, 0 AS issued
    FROM grn_daily_main WHERE item_code IS NOT NULL
    UNION ALL
    SELECT trim(item_code, ' '), um, date_trunc('month', issue_date)::DATE, 0,
           CASE WHEN regexp_full_match(trim(quantity, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(quantity, ' ')::DECIMAL(21, 6) END
    FROM issue_daily_main WHERE item_code IS NOT NULL
), months AS (
    SELECT item_code, um, month, coalesce(sum(received), 0) AS received_qty, coalesce(sum(issued), 0) AS issued_qty,
           count(*) FILTER (received IS NULL OR issued IS NULL) AS unreadable_lines
    FROM moves GROUP BY item_code, um, month
)
SELECT item_code, um, month, received_qty, issued_qty,
       CASE WHEN month IS NOT NULL THEN sum(received_qty - issued_qty) OVER (
           PARTITION BY item_code, um, month IS NULL ORDER BY month) END AS balance, unreadable_lines
FROM months
