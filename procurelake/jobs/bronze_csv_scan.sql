-- Every landed line as text, with its file.
SELECT dump_key, id, issue_date, item_name, last_updated, item_category_code, item_category_name,
       department_code, department_name, item_code, cost_centre_code, cost_name, um, quantity, rate, value
FROM issue_bronze_rows
