WITH unconfigured AS (
    SELECT type_name, belong_project, count(*) AS car_rows
    FROM inventory ANTI JOIN project_config USING (type_name, belong_project)
    WHERE type_name IS NOT NULL AND belong_project IS NOT NULL
    GROUP BY ALL)
SELECT u.*, id_che300 AS suggested_trim, count(id_che300) AS votes
FROM unconfigured u
LEFT JOIN (FROM project_config WHERE id_che300 IS NOT NULL) c
    ON translate(c.type_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(u.type_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY u.type_name, u.belong_project, car_rows, id_che300
QUALIFY row_number() OVER (PARTITION BY u.type_name, u.belong_project ORDER BY votes DESC, id_che300) = 1
