-- uses: impute_registration
SELECT * REPLACE (3 * round((select_partition_month - select_regdate) / 365, 2) AS select_mile) FROM impute_registration
