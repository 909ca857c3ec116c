-- uses: clean_listings
SELECT series, count(*) AS count_s FROM clean_listings GROUP BY ALL
