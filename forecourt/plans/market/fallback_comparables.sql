-- uses: clean_listings, trim_support
SELECT c.id_che300, c.* EXCLUDE (id_che300)
FROM trim_support g
JOIN clean_listings c ON c.series = g.series AND c.auto = g.auto AND c.model_year = g.model_name[1:4]
WHERE g.cou < 800
