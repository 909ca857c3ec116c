-- uses: configured_cars
SELECT car_id, 'stock' AS cohort, COLUMNS('^select_')
FROM configured_cars
WHERE is_sold = 0 AND is_future = 0 AND operate_status = 4
