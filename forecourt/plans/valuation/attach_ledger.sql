-- uses: car_prices, car_ledger
SELECT car_id, select_model_id, select_model_name, select_model_price, select_regdate, select_partition_month,
       select_mile, fb_price, pm_price, l.* EXCLUDE (car_id)
FROM car_prices JOIN car_ledger l USING (car_id)
