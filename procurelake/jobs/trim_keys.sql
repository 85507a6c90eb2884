-- Receipt join keys with leading and trailing spaces removed.
SELECT id, trim(purchase_order_number, ' ') AS order_key, trim(item_code, ' ') AS item_key FROM grn_daily_main
