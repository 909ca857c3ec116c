-- uses: clean_listings, watchlist, trim_support
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS listing, * FROM clean_listings),
members AS (
    SELECT g.*, listing, quotes
    FROM trim_support g
    JOIN numbered c ON c.model_name IS NOT DISTINCT FROM g.model_name
        AND c.series IS NOT DISTINCT FROM g.series AND c.auto IS NOT DISTINCT FROM g.auto
    WHERE c.id_che300 IN (FROM watchlist)
    UNION
    SELECT g.*, listing, quotes
    FROM trim_support g
    JOIN numbered c ON c.series = g.series AND c.auto = g.auto AND c.model_year = g.model_name[1:4]
    WHERE g.cou < 800)
SELECT model_name, series, auto, cou, count(*) AS sample_rows,
       quantile_cont(quotes, 0.25) AS q25, quantile_cont(quotes, 0.5) AS q50, quantile_cont(quotes, 0.75) AS q75
FROM members
GROUP BY ALL
