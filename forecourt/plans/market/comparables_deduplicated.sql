-- uses: clean_listings, watchlist, trim_support
SELECT * FROM (
    SELECT id_che300, * EXCLUDE (id_che300),
           CASE WHEN id_che300 IN (FROM watchlist) THEN 'exact' ELSE 'widened' END AS chosen_as,
           (SELECT count(*) FROM trim_support g
            WHERE g.cou < 800 AND c.series = g.series AND c.auto = g.auto AND c.model_year = g.model_name[1:4]
           ) AS thin_groups
    FROM clean_listings c)
WHERE chosen_as = 'exact' OR thin_groups > 0
