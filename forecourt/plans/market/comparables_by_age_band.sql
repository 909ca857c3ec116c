-- uses: comparables
SELECT series, ceil(user_years / 0.75e0)::INT AS age_band, count(*) AS listings,
       avg(quotes_p) AS mean_retention, avg(quotes) AS mean_quotes
FROM comparables
GROUP BY ALL
