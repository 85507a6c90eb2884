-- Lines left after the delete logs of each domain.
WITH lines AS (
    SELECT 'PUR' AS domain, id, last_updated FROM pur_order_daily_main
    UNION ALL SELECT 'GRN', id, last_updated FROM grn_daily_main
    UNION ALL SELECT 'ISSUE', id, last_updated FROM issue_daily_main
), notices AS (
    SELECT 'PUR' AS domain, id, deleted_at FROM pur_order_deletes
    UNION ALL SELECT 'GRN', id, deleted_at FROM grn_deletes
    UNION ALL SELECT 'ISSUE', id, deleted_at FROM issue_deletes
)
SELECT domain, id, last_updated FROM lines WHERE NOT EXISTS (
    SELECT 1 FROM notices n WHERE n.domain = lines.domain AND n.id = lines.id
    AND (lines.last_updated IS NULL OR n.deleted_at >= lines.last_updated))
