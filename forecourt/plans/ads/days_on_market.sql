-- uses: clean_listings
WITH ads AS (
    SELECT series, (max(update_time)::DATE - min(update_time)::DATE)::INT AS days_listed,
           max(update_time) < DATE '2018-08-19' AS has_ended
    FROM clean_listings WHERE series IS NOT NULL
    GROUP BY series, car_platform, id_che300, regdate, color, location, mile),
durations AS (
    SELECT series, days_listed,
           (SELECT count(*) FROM ads b WHERE b.series = a.series AND b.days_listed >= a.days_listed) AS at_risk,
           count(*) FILTER (has_ended) AS ended
    FROM ads a GROUP BY series, days_listed)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY series ORDER BY days_listed) AS still_listed FROM durations
