-- uses: clean_listings, exact_comparables
WITH thin AS (
    SELECT model_name, series, auto, count(*) AS cou, avg(quotes) AS own_quotes
    FROM exact_comparables GROUP BY ALL HAVING count(*) < 800)
SELECT g.*, count(quotes) AS pool_rows, avg(quotes) AS pool_quotes, avg(quotes) / nullif(own_quotes, 0) - 1 AS bias
FROM thin g
LEFT JOIN clean_listings c ON c.series = g.series AND c.auto = g.auto AND c.model_year = g.model_name[1:4]
GROUP BY g.model_name, g.series, g.auto, cou, own_quotes
