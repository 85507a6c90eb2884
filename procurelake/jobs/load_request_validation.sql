-- Known domain name (exact) and the page size that applies to each request.
SELECT request_id, process,
       coalesce(process IN ('PUR', 'GRN', 'ISSUE'), false) AS valid,
       coalesce(row_limit, 100) AS effective_limit,
       coalesce(row_limit, 100) >= 0 AS limit_ok
FROM load_requests
