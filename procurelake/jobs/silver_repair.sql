-- What changes when issue silver, built from the newest landed rows, is repaired from the source.
WITH typed AS (
    SELECT try_cast(trim(id, ' ') AS BIGINT) AS id, CASE WHEN regexp_full_match(issue_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(issue_date AS TIMESTAMP) END AS issue_date, item_category_code, item_category_name, department_code, department_name, item_code, cost_centre_code, cost_name, item_name, um, quantity, rate, value, CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(last_updated AS TIMESTAMP) END AS last_updated, dump_key
    FROM issue_bronze_rows
), silver AS (
    SELECT id, issue_date, item_category_code, item_category_name, department_code, department_name, item_code, cost_centre_code, cost_name, item_name, um, quantity, rate, value, last_updated FROM typed WHERE id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, dump_key DESC, issue_date DESC NULLS LAST, item_category_code DESC NULLS LAST, item_category_name DESC NULLS LAST, department_code DESC NULLS LAST, department_name DESC NULLS LAST, item_code DESC NULLS LAST, cost_centre_code DESC NULLS LAST, cost_name DESC NULLS LAST, item_name DESC NULLS LAST, um DESC NULLS LAST, quantity DESC NULLS LAST, rate DESC NULLS LAST, value DESC NULLS LAST) = 1
), source AS (
    SELECT id, issue_date, item_category_code, item_category_name, department_code, department_name, item_code, cost_centre_code, cost_name, item_name, um, quantity, rate, value, last_updated FROM issue_daily_main i WHERE NOT EXISTS (
        SELECT 1 FROM issue_deletes d WHERE d.id = i.id AND (i.last_updated IS NULL OR d.deleted_at >= i.last_updated))
)
SELECT coalesce(a.id, b.id) AS id, CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'replaced' END AS action,
       a.last_updated AS silver_last_updated, b.last_updated AS source_last_updated
FROM silver a FULL JOIN source b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR ROW(a.id, a.issue_date, a.item_category_code, a.item_category_name, a.department_code, a.department_name, a.item_code, a.cost_centre_code, a.cost_name, a.item_name, a.um, a.quantity, a.rate, a.value, a.last_updated) IS DISTINCT FROM ROW(b.id, b.issue_date, b.item_category_code, b.item_category_name, b.department_code, b.department_name, b.item_code, b.cost_centre_code, b.cost_name, b.item_name, b.um, b.quantity, b.rate, b.value, b.last_updated)
