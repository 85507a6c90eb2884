-- Supplier codes that share a name, directly or through other codes.
WITH RECURSIVE named AS (
    SELECT DISTINCT supplier_code AS code, nullif(lower(regexp_replace(trim(supplier_name, ' '), ' +', ' ', 'g')), '') AS name
    FROM (SELECT supplier_code, supplier_name FROM pur_order_daily_main
          UNION ALL SELECT supplier_code, supplier_name FROM grn_daily_main)
    WHERE supplier_code IS NOT NULL
), linked AS (
    SELECT a.code, b.code AS other, a.name FROM named a JOIN named b USING (name)
), reached AS (
    SELECT DISTINCT code, code AS other FROM named
    UNION
    SELECT reached.code, linked.other FROM reached JOIN linked ON reached.other = linked.code
)
SELECT r.code AS supplier_code, min(r.other) AS group_code, count(*) AS group_size,
       (SELECT count(DISTINCT l.name) FROM linked l WHERE l.code = r.code AND l.other <> r.code) AS shared_names
FROM reached r GROUP BY r.code
