-- uses: clean_listings
WITH moments AS (
    SELECT series, count(*) AS listings,
           avg(user_years) AS a, avg(mile) AS m, avg(quotes_p) AS r,
           var_pop(user_years) AS aa, var_pop(mile) AS mm, covar_pop(user_years, mile) AS am,
           covar_pop(user_years, quotes_p) AS ar, covar_pop(mile, quotes_p) AS mr,
           count(DISTINCT user_years) = 1 OR count(DISTINCT mile) = 1
               OR corr(user_years, mile) ^ 2 > 0.999999e0 AS singular
    FROM clean_listings WHERE series IS NOT NULL GROUP BY series),
slopes AS (
    SELECT *, if(singular, 0, (ar * mm - mr * am) / (aa * mm - am * am)) AS per_year,
           if(singular, 0, (mr * aa - ar * am) / (aa * mm - am * am)) AS per_mile
    FROM moments)
SELECT series, listings, round(r - per_year * a - per_mile * m, 6) AS intercept,
       round(per_year, 6) AS age_slope, round(per_mile, 6) AS mile_slope, singular
FROM slopes
