WITH names AS (
    SELECT model_name, translate(model_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ' || chr(12288),
                                 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (SELECT model_name FROM listings UNION SELECT model_name FROM trim_catalog)),
named AS (
    SELECT model_name, trim_id
    FROM names
    JOIN (SELECT loose, min(id_che300) AS trim_id FROM trim_catalog JOIN names USING (model_name) GROUP BY ALL)
    USING (loose)),
places AS (
    SELECT location, province FROM listings WHERE province IS NOT NULL GROUP BY location, province
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, province) = 1),
repaired AS (
    SELECT l.* EXCLUDE (load_time) REPLACE (
               coalesce(t.id_che300, l.id_che300) AS id_che300, coalesce(t.brand, l.brand) AS brand,
               coalesce(t.series, l.series) AS series, coalesce(t.model_year, l.model_year) AS model_year,
               coalesce(t.model_name, l.model_name) AS model_name,
               coalesce(t.model_price, l.model_price) AS model_price,
               coalesce(t.auto, l.auto) AS auto, coalesce(p.province, l.province) AS province),
           floor(quotes / nullif(coalesce(t.model_price, l.model_price), 0) * 100e0 + 0.5e0) / 100e0 AS quotes_p,
           CASE WHEN i.id_che300 IS NOT NULL THEN 'id'
                WHEN trim_id IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by,
           (floor(quotes / nullif(l.model_price, 0) * 100e0 + 0.5e0) BETWEEN 6 AND 94
            AND year(regdate) - try_cast(l.model_year AS DOUBLE) >= -2) IS NOT TRUE AS recovered
    FROM listings l
    LEFT JOIN trim_catalog i ON i.id_che300 = l.id_che300
    LEFT JOIN named n ON n.model_name = l.model_name
    LEFT JOIN trim_catalog t ON t.id_che300 = coalesce(i.id_che300, trim_id)
    LEFT JOIN places p ON p.location = l.location)
SELECT * FROM repaired
WHERE quotes_p > 0.05e0 AND quotes_p < 0.95e0 AND user_years > 0 AND user_years < 10 AND mile > 0 AND mile < 50
  AND year(regdate) - try_cast(model_year AS DOUBLE) >= -2
  AND strftime(update_time, '%Y-%m') > strftime(DATE '2018-09-18' - 365, '%Y-%m')
