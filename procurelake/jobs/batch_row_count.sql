-- Rows read from all landed files and rows left after one version per id.
SELECT count(*) AS rows_read, count(DISTINCT id) AS rows_written FROM issue_bronze_rows
