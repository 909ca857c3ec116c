-- uses: credible_listings, watchlist
WITH known AS (
    SELECT run_date, c.*, coalesce(id_che300 IN (FROM watchlist), false) AS watched
    FROM (SELECT DATE '2017-09-26' + 7 * week::INT AS run_date FROM range(52) weeks(week))
    JOIN credible_listings c
      ON load_time < run_date AND strftime(update_time, '%Y-%m') > strftime(run_date - 365, '%Y-%m')),
thin AS (SELECT run_date, model_name, series, auto FROM known WHERE watched GROUP BY ALL HAVING count(*) < 800),
borrowed AS (
    SELECT run_date, series, count(*) AS added
    FROM thin JOIN known USING (run_date, series, auto)
    WHERE model_year = thin.model_name[1:4]
    GROUP BY ALL),
listed AS (SELECT run_date, series, count(*) AS count_s, count(*) FILTER (watched) AS exact FROM known GROUP BY ALL)
SELECT run_date, series, count_s, exact + coalesce(added, 0) AS comparable_rows,
       if(exact > 0 AND series IS NOT NULL, count_s, 0) AS supply_total
FROM listed LEFT JOIN borrowed USING (run_date, series)
