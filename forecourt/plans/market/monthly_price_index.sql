-- uses: clean_listings
WITH medians AS (
    SELECT brand, id_che300, date_trunc('month', update_time)::DATE AS update_month, median(quotes_p) AS retention
    FROM clean_listings WHERE brand IS NOT NULL AND id_che300 IS NOT NULL GROUP BY ALL),
links AS (
    SELECT m.brand, m.update_month, count(p.retention) AS matched_trims,
           coalesce(geomean(m.retention / p.retention), 1) AS link
    FROM medians m
    LEFT JOIN medians p ON p.brand = m.brand AND p.id_che300 = m.id_che300
        AND p.update_month + INTERVAL 1 MONTH = m.update_month
    GROUP BY m.brand, m.update_month)
SELECT *, 100 * product(link) OVER (PARTITION BY brand ORDER BY update_month) AS price_index FROM links
