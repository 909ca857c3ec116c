SELECT DISTINCT id_che300 FROM project_config WHERE id_che300 IS NOT NULL
