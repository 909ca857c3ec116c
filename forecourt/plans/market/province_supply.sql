-- uses: watched_series_listings
SELECT brand, series, province, count(*) AS count_n FROM watched_series_listings GROUP BY ALL
