-- uses: clean_listings
SELECT province, id_che300, count(*) AS listings,
       (rank() OVER (PARTITION BY province ORDER BY count(*) DESC))::INT AS place
FROM clean_listings
WHERE id_che300 IS NOT NULL
GROUP BY province, id_che300
QUALIFY place <= 10
