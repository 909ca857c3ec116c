-- uses: clean_listings
WITH days AS (
    SELECT series, update_time::DATE AS update_day, count(*) AS n, sum(quotes_p) AS retention
    FROM clean_listings GROUP BY ALL)
SELECT d.series, d.update_day, d.n AS day_listings,
       (sum(e.n) FILTER (d.update_day - e.update_day < 28))::BIGINT AS window_listings,
       sum(e.retention) FILTER (d.update_day - e.update_day < 28) / window_listings AS window_retention,
       sum(e.n)::BIGINT - window_listings AS prior_listings
FROM days d
JOIN days e ON e.series IS NOT DISTINCT FROM d.series AND d.update_day - e.update_day BETWEEN 0 AND 55
GROUP BY d.series, d.update_day, d.n
