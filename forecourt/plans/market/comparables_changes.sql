-- uses: credible_listings, watchlist, comparables
WITH old_clean AS (
    SELECT id_che300, * EXCLUDE (id_che300, load_time)
    FROM credible_listings
    WHERE load_time < DATE '2018-08-28'
      AND strftime(update_time, '%Y-%m') > strftime(DATE '2018-08-28' - 365, '%Y-%m')),
old_exact AS (SELECT * FROM old_clean WHERE id_che300 IN (FROM watchlist)),
old_thin AS (SELECT model_name, series, auto FROM old_exact GROUP BY ALL HAVING count(*) < 800),
old_rows AS (
    SELECT * FROM old_exact
    UNION ALL
    SELECT c.* FROM old_thin g
    JOIN old_clean c ON c.series = g.series AND c.auto = g.auto AND c.model_year = g.model_name[1:4]),
fates AS (
    SELECT series, 'kept' AS fate FROM (FROM old_rows INTERSECT ALL FROM comparables)
    UNION ALL SELECT series, 'added' FROM (FROM comparables EXCEPT ALL FROM old_rows)
    UNION ALL SELECT series, 'removed' FROM (FROM old_rows EXCEPT ALL FROM comparables))
SELECT series, count(*) FILTER (fate = 'kept') AS kept, count(*) FILTER (fate = 'added') AS added,
       count(*) FILTER (fate = 'removed') AS removed
FROM fates
GROUP BY ALL
