-- Landing file path of each valid request, from its (UTC) export time.
SELECT request_id,
       'elt_rds_dumps/' || process || '/year=' || strftime(requested_at, '%Y') || '/month='
       || strftime(requested_at, '%m') || '/dump_' || strftime(requested_at, '%Y%m%dT%H%M%S')
       || '.csv' AS path
FROM load_requests WHERE process IN ('PUR', 'GRN', 'ISSUE')
