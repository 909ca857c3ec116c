WITH fields AS (
    SELECT car_platform,
           unnest(['brand', 'series', 'model_year', 'model_name', 'model_price', 'auto']) AS field_name,
           unnest([l.brand, l.series, l.model_year, l.model_name, l.model_price::TEXT, l.auto]) AS listed,
           unnest([t.brand, t.series, t.model_year, t.model_name, t.model_price::TEXT, t.auto]) AS official
    FROM listings l JOIN trim_catalog t USING (id_che300))
SELECT car_platform, field_name, count(official) AS compared,
       count(official) FILTER (listed IS NULL) AS missing, count(*) FILTER (listed <> official) AS differing
FROM fields
GROUP BY car_platform, field_name
