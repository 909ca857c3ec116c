-- uses: clean_listings
WITH RECURSIVE ads AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY first_seen, mile, car_platform) AS ad
    FROM (SELECT car_platform, id_che300, regdate, color, location, mile, min(update_time) AS first_seen
          FROM clean_listings GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL),
links AS (
    SELECT a.ad, b.ad AS other
    FROM ads a JOIN ads b USING (id_che300, regdate, color, location)
    WHERE a.car_platform <> b.car_platform AND abs(a.mile - b.mile) <= 0.100001e0
      AND abs(epoch_us(a.first_seen) - epoch_us(b.first_seen)) <= 336 * 3600000000),
reached AS (
    SELECT ad, ad AS other FROM ads
    UNION
    SELECT reached.ad, links.other FROM reached JOIN links ON links.ad = reached.other),
cars AS (SELECT ad, min(other) AS leader, count(*) AS car_ads FROM reached GROUP BY ad)
SELECT ads.* EXCLUDE (ad), l.car_platform AS lead_platform, l.mile AS lead_mile, car_ads
FROM ads JOIN cars USING (ad) JOIN ads l ON l.ad = leader
