SELECT * EXCLUDE (is_primary), count(*) FILTER (is_primary) AS primary_copies,
       count(*) FILTER (NOT is_primary) AS replica_copies
FROM (SELECT *, true AS is_primary FROM adhoc_history_primary UNION ALL SELECT *, false FROM adhoc_history_replica)
GROUP BY ALL
HAVING primary_copies != replica_copies
