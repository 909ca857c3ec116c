-- uses: valuation_requests, trim_rates
WITH old_cars AS (
    SELECT car_id, is_sold, id_che300 AS trim_id, license_reg_date AS regdate
    FROM inventory_previous JOIN project_config_previous USING (type_name, belong_project)
    WHERE is_sold = 1 OR is_sold = 0 AND (is_future = 1 OR is_future = 0 AND operate_status = 4)),
old_modes AS (
    SELECT trim_id, regdate AS modal_date FROM old_cars GROUP BY trim_id, regdate
    QUALIFY row_number() OVER (PARTITION BY trim_id
                               ORDER BY sum(if(is_sold = 1, 1, 5)) DESC, regdate DESC NULLS LAST) = 1),
old_run AS (
    SELECT DISTINCT ON (car_id) car_id, trim_id AS old_trim,
           if(regdate = DATE '1899-12-31', modal_date, regdate) AS old_regdate
    FROM old_cars LEFT JOIN old_modes USING (trim_id)
    WHERE is_sold = 0 AND car_id IS NOT NULL
    ORDER BY old_trim NULLS LAST, old_regdate NULLS LAST),
new_run AS (
    SELECT DISTINCT ON (car_id) car_id, select_model_id AS new_trim, select_regdate AS new_regdate
    FROM valuation_requests
    WHERE cohort <> 'sold' AND select_partition_month = DATE '2018-09-18' AND car_id IS NOT NULL
    ORDER BY new_trim NULLS LAST, new_regdate NULLS LAST),
steps AS (
    SELECT car_id, CASE WHEN o.car_id IS NULL THEN 'new' WHEN n.car_id IS NULL THEN 'old' ELSE 'both' END AS presence,
           old_trim, new_trim, old_regdate, new_regdate, unnest([0, 1, 2, 3]) AS step,
           unnest([old_trim, old_trim, old_trim, new_trim]) AS id_che300,
           unnest([DATE '2018-08-28' - old_regdate, DATE '2018-09-18' - old_regdate,
                   DATE '2018-09-18' - new_regdate, DATE '2018-09-18' - new_regdate]) / 365 AS age
    FROM old_run o FULL JOIN new_run n USING (car_id)),
scored AS (
    SELECT steps.* EXCLUDE (id_che300, age),
           CASE WHEN age IS NOT NULL THEN model_price * least(0.95e0, greatest(0.05e0,
               base_ratio - per_year * age - per_mile * (3 * round(age, 2)))) * auction_ratio END AS pm
    FROM steps LEFT JOIN trim_catalog USING (id_che300) LEFT JOIN trim_rates USING (id_che300)),
valued AS (
    SELECT * EXCLUDE (pm),
           if(count(pm) = count(*), floor(sum(floor(pm * 1e6 + 0.5e0)) / (count(*) * 1e4) + 0.5e0) * 100, NULL) AS yuan
    FROM scored GROUP BY ALL)
SELECT * EXCLUDE (v), v[1] AS old_value, v[4] AS new_value, if(presence = 'both', v[2] - v[1], NULL) AS age_effect,
       v[3] - v[2] AS registration_effect, v[4] - v[3] AS config_effect
FROM (SELECT * EXCLUDE (step, yuan), list(yuan ORDER BY step) AS v FROM valued GROUP BY ALL)
