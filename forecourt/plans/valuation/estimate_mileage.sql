-- uses: anchored_horizon
SELECT *, 4 * round((select_partition_month - select_regdate) / 365, 2) AS select_mile FROM anchored_horizon
