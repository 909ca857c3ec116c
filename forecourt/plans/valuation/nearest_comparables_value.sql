-- uses: typed_requests, clean_listings
WITH asked AS (SELECT DISTINCT * FROM typed_requests WHERE COLUMNS(*) IS NOT NULL),
nearest AS (
    SELECT asked.*, t.model_price, quotes_p,
           round(3 * abs(user_years - round((select_partition_month - select_regdate) / 365, 2))
                 + abs(mile - select_mile), 6) AS distance
    FROM asked JOIN trim_catalog t ON t.id_che300 = select_model_id LEFT JOIN clean_listings USING (series)
    QUALIFY rank() OVER (
        PARTITION BY select_model_id, select_regdate, select_mile, select_partition_month ORDER BY distance) <= 20)
SELECT select_model_id, select_regdate, select_mile, select_partition_month,
       count(distance) AS neighbours, max(distance) AS radius, max(model_price) * avg(quotes_p) AS estimate
FROM nearest
GROUP BY ALL
