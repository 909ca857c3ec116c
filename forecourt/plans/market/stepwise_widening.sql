-- uses: clean_listings, watchlist
WITH steps AS (SELECT *, unnest(range(7))::INT AS step FROM trim_catalog JOIN watchlist USING (id_che300)),
members AS (
    SELECT id_che300, step, quotes_p FROM steps LEFT JOIN clean_listings USING (id_che300)
    UNION ALL
    SELECT t.id_che300, step, quotes_p
    FROM steps t JOIN clean_listings c USING (series, auto)
    WHERE c.id_che300 IS DISTINCT FROM t.id_che300
      AND abs(try_cast(c.model_year AS DOUBLE) - try_cast(t.model_year AS DOUBLE)) < step)
SELECT id_che300, step, count(quotes_p) >= 800 AS enough, count(quotes_p) AS sample_rows,
       avg(quotes_p) AS mean_retention
FROM members
GROUP BY id_che300, step
QUALIFY step = min(CASE WHEN enough THEN step ELSE 6 END) OVER (PARTITION BY id_che300)
