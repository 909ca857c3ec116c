-- uses: clean_listings
SELECT series, date_trunc('month', update_time)::DATE AS update_month, count(*) AS count_s
FROM clean_listings
GROUP BY ALL
