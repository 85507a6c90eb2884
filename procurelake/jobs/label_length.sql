-- Supplier name length in characters per receipt line.
SELECT id, length(supplier_name) AS name_length FROM grn_daily_main
