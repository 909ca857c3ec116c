-- uses: clean_listings, watchlist
SELECT *, CASE WHEN clean_rows = 0 THEN 'none' WHEN clean_rows < 800 THEN 'thin' ELSE 'enough' END AS coverage
FROM (
    SELECT id_che300, id_che300 IN (SELECT id_che300 FROM trim_catalog) AS in_catalog,
           (SELECT count(*) FROM listings l WHERE l.id_che300 = w.id_che300) AS raw_rows,
           (SELECT count(*) FROM clean_listings c WHERE c.id_che300 = w.id_che300) AS clean_rows,
           (SELECT max(update_time) FROM clean_listings c WHERE c.id_che300 = w.id_che300) AS last_update
    FROM watchlist w)
