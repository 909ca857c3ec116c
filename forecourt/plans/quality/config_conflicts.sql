SELECT type_name, belong_project, count(*) AS config_rows,
       count(DISTINCT id_che300) AS trims, count(DISTINCT is_future) AS stages,
       (SELECT count(*) FROM inventory i
        WHERE i.type_name = c.type_name AND i.belong_project = c.belong_project) AS car_rows
FROM project_config c
WHERE type_name IS NOT NULL AND belong_project IS NOT NULL
GROUP BY type_name, belong_project
HAVING count(*) >= 2
