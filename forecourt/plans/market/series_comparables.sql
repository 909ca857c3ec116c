SELECT * EXCLUDE (model_year, update_time, load_time)
FROM listings
WHERE series IN (SELECT series FROM trim_catalog JOIN project_config USING (id_che300))
