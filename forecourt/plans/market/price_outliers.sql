-- uses: clean_listings
WITH screened AS (
    SELECT *, count(*) OVER peers AS n,
           quantile_cont(quotes, 0.25) OVER peers AS q25, quantile_cont(quotes, 0.75) OVER peers AS q75
    FROM clean_listings WHERE id_che300 IS NOT NULL
    WINDOW peers AS (PARTITION BY id_che300, floor(user_years)))
SELECT car_platform, id_che300, location, update_time, user_years, mile, quotes, q25, q75,
       CASE WHEN quotes < q25 - (1.5e0 * (q75 - q25) + 1e-6) THEN 'low'
            WHEN quotes > q75 + (1.5e0 * (q75 - q25) + 1e-6) THEN 'high' END AS side
FROM screened
WHERE n >= 20 AND side IS NOT NULL
