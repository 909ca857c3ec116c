-- Every pair of a car and a configuration row, under the names that requests use.
SELECT car_id, is_sold, is_future, operate_status, id_che300 AS select_model_id, license_reg_date AS select_regdate,
       kilometre / 10000 AS select_mile, sell_time::DATE AS select_partition_month
FROM inventory JOIN project_config USING (type_name, belong_project)
