-- uses: ad_price_history
WITH ads AS (
    SELECT car_platform, count(*) FILTER (quotes < previous_quotes) AS n,
           (min(valid_from) FILTER (quotes < previous_quotes))::DATE - min(valid_from)::DATE AS waited,
           first(1 - quotes / previous_quotes ORDER BY valid_from) FILTER (quotes < previous_quotes) AS first_cut
    FROM ad_price_history GROUP BY car_platform, id_che300, regdate, color, location, mile)
SELECT car_platform, count(*) AS ads, count(*) FILTER (n > 0) AS ads_cut, sum(n)::BIGINT AS cuts,
       avg(waited) AS days_to_first_cut, avg(first_cut) AS first_cut_share
FROM ads
GROUP BY car_platform
