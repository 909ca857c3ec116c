-- uses: clean_listings
WITH months AS (SELECT make_date(2018, unnest(range(1, 10)), 1) AS test_month),
moments AS (
    SELECT test_month, series, count(*) AS train_rows,
           avg(user_years) AS a, avg(mile) AS m, avg(quotes_p) AS r,
           var_pop(user_years) AS aa, var_pop(mile) AS mm, covar_pop(user_years, mile) AS am,
           covar_pop(user_years, quotes_p) AS ar, covar_pop(mile, quotes_p) AS mr,
           count(DISTINCT user_years) = 1 OR count(DISTINCT mile) = 1
               OR corr(user_years, mile) ^ 2 > 0.999999e0 AS singular
    FROM months JOIN clean_listings ON update_time < test_month
    GROUP BY test_month, series HAVING count(*) >= 30),
slopes AS (
    SELECT *, if(singular, 0, (ar * mm - mr * am) / (aa * mm - am * am)) AS per_year,
           if(singular, 0, (mr * aa - ar * am) / (aa * mm - am * am)) AS per_mile
    FROM moments)
SELECT test_month, s.series, train_rows, count(*) AS test_rows,
       avg(abs(least(0.95e0, greatest(0.05e0, round(r - per_year * a - per_mile * m, 6)
           + round(per_year, 6) * user_years + round(per_mile, 6) * mile)) - quotes_p)) AS mae,
       avg(abs(r - quotes_p)) AS baseline_mae
FROM slopes s JOIN clean_listings c ON c.series = s.series AND date_trunc('month', update_time) = test_month
GROUP BY ALL
