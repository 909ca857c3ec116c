SELECT DISTINCT belong_project, project_name
FROM inventory ANTI JOIN project_config USING (belong_project)
WHERE belong_project IS NOT NULL
