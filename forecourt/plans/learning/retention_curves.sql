-- uses: clean_listings
SELECT series, province, floor(user_years) + 0.5e0 AS age, median(quotes_p) AS retention
FROM clean_listings
WHERE series IS NOT NULL AND province IS NOT NULL
GROUP BY ALL
