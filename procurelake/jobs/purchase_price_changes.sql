-- Each order line's price beside the last one agreed before it for the same item and unit.
WITH p AS (
    SELECT id AS order_id, item_code, supplier_code, trim(item_code, ' ') AS item, um, order_date,
           (CASE WHEN regexp_full_match(trim(rate, ' '), '[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(rate, ' ')::DECIMAL(21, 6) END)::DOUBLE
           * (CASE WHEN regexp_full_match(trim(exchange_rate, ' '), '[0-9]{1,15}(\.[0-9]{1,6})?') THEN trim(exchange_rate, ' ')::DECIMAL(21, 6) END)::DOUBLE AS price
    FROM pur_order_daily_main
), q AS (
    SELECT *, CASE WHEN item IS NOT NULL AND order_date IS NOT NULL THEN
        last_value(CASE WHEN price > 0 AND order_date IS NOT NULL THEN struct_pack(i := order_id, s := supplier_code, p := price) END
                   IGNORE NULLS) OVER (PARTITION BY item, um ORDER BY order_date NULLS FIRST, order_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS l
    FROM p
)
SELECT order_id, item_code, supplier_code, price, l.i AS previous_id, l.s AS previous_supplier, l.p AS previous_price,
       price / l.p AS price_ratio
FROM q
