-- Value ordered, received and issued per cost code and month.
WITH facts AS (
    SELECT cost_project AS code, cost_project_name AS name, order_date AS day, 1 AS kind,
           (CASE WHEN regexp_full_match(trim(order_value, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(order_value, ' ')::DECIMAL(21, 6) END)::DOUBLE
           * (CASE WHEN regexp_full_match(trim(exchange_rate, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(exchange_rate, ' ')::DECIMAL(21, 6) END)::DOUBLE AS amount
    FROM pur_order_daily_main
    UNION ALL
    SELECT cost_project, cost_project_name, grn_date, 2,
           (CASE WHEN regexp_full_match(trim(net_amount, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(net_amount, ' ')::DECIMAL(21, 6) END)::DOUBLE
           * (CASE WHEN regexp_full_match(trim(exchange_rate, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(exchange_rate, ' ')::DECIMAL(21, 6) END)::DOUBLE
    FROM grn_daily_main
    UNION ALL
    SELECT cost_centre_code, cost_name, issue_date, 3,
           (CASE WHEN regexp_full_match(trim(value, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(value, ' ')::DECIMAL(21, 6) END)::DOUBLE
    FROM issue_daily_main
), names AS (
    SELECT code, arg_max(name, (length(name), name)) AS name FROM facts WHERE name IS NOT NULL GROUP BY code
)
SELECT code AS cost_code, date_trunc('month', day)::DATE AS month, any_value(names.name) AS cost_project_name,
       coalesce(sum(amount) FILTER (kind = 1), 0) AS ordered_value, coalesce(sum(amount) FILTER (kind = 2), 0) AS received_value,
       coalesce(sum(amount) FILTER (kind = 3), 0) AS issued_value, count(*) FILTER (amount IS NULL) AS unreadable_lines
FROM facts LEFT JOIN names USING (code) WHERE code IS NOT NULL GROUP BY 1, 2
