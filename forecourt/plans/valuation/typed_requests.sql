-- The one-off requests, with null for every cell that cannot be read.
SELECT select_model_id,
       CASE WHEN trim(select_regdate, ' ') SIMILAR TO '\d{4}(-\d{1,2}-|/\d{1,2}/)\d{1,2}'
            THEN try_cast(replace(select_regdate, '/', '-') AS DATE) END AS select_regdate,
       CASE WHEN trim(select_mile, ' ') SIMILAR TO '-?\d+(\.\d+)?'
            THEN try_cast(select_mile AS DOUBLE) END AS select_mile,
       CASE WHEN trim(select_partition_month, ' ') SIMILAR TO '\d{4}(-\d{1,2}-|/\d{1,2}/)\d{1,2}'
            THEN try_cast(replace(select_partition_month, '/', '-') AS DATE) END AS select_partition_month
FROM adhoc_requests
