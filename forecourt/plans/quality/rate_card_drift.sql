-- uses: clean_listings
WITH rated AS (
    SELECT series,
           CASE WHEN base_ratio IS NOT NULL THEN
               least(0.95e0, greatest(0.05e0, base_ratio - per_year * user_years - per_mile * mile)) - quotes_p
           END AS excess
    FROM clean_listings LEFT JOIN price_rates USING (series, province) WHERE series IS NOT NULL)
SELECT series, count(*) AS listings, count(excess) AS rated_listings, avg(excess) AS bias, avg(abs(excess)) AS mae
FROM rated
GROUP BY series
