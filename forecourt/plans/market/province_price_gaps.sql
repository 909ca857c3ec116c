-- uses: exact_comparables
WITH prices AS (
    SELECT id_che300, province, round(median(quotes), 6) AS price
    FROM exact_comparables WHERE province IS NOT NULL GROUP BY ALL HAVING count(*) >= 5)
SELECT id_che300, count(*) AS provinces,
       first(province ORDER BY price, province) AS low_province, min(price) AS low_price,
       first(province ORDER BY price DESC, province) AS high_province, max(price) AS high_price,
       max(price) - min(price) AS gap
FROM prices
GROUP BY id_che300
HAVING count(*) >= 2
