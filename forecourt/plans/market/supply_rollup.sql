-- uses: clean_listings
SELECT CASE grouping(regional, province) WHEN 0 THEN 'province' WHEN 1 THEN 'regional' ELSE 'country' END AS area_level,
       grouping(brand) = 1 AS all_brands, regional, province, brand,
       count(*) AS listings, count(DISTINCT id_che300) AS trims, avg(quotes_p) AS mean_retention
FROM clean_listings
GROUP BY ROLLUP (regional, province), ROLLUP (brand)
HAVING count(*) > 0
