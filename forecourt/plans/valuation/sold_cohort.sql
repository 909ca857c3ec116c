-- uses: configured_cars
SELECT car_id, 'sold' AS cohort, COLUMNS('^select_') FROM configured_cars WHERE is_sold = 1
