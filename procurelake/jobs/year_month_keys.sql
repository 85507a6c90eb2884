-- Silver partition keys from each order line's change stamp.
SELECT id, strftime(last_updated, '%Y') AS year, strftime(last_updated, '%m') AS month FROM pur_order_daily_main
