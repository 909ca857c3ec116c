-- uses: configured_cars, valuation_requests, car_valuation
SELECT DISTINCT car_id,
       CASE WHEN NOT EXISTS (FROM configured_cars c WHERE c.car_id = i.car_id) THEN 'no_config'
            WHEN NOT EXISTS (FROM valuation_requests r WHERE r.car_id = i.car_id) THEN 'no_cohort'
            WHEN NOT EXISTS (FROM financials f WHERE f.car_id = i.car_id) THEN 'no_financials'
            ELSE 'no_price' END AS reason
FROM inventory i ANTI JOIN (FROM car_valuation WHERE pm_price IS NOT NULL) USING (car_id)
WHERE car_id IS NOT NULL
