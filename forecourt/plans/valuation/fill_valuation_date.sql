-- uses: project_requests
SELECT * REPLACE (coalesce(select_partition_month, DATE '2018-09-18') AS select_partition_month) FROM project_requests
