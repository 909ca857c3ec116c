SELECT * FROM (
    SELECT car_id,
           (SELECT count(*) FROM inventory i WHERE i.car_id = c.car_id) AS inventory_rows,
           (SELECT count(*) FROM financials f WHERE f.car_id = c.car_id) AS financial_rows,
           (SELECT max(cost) - min(cost) FROM financials f WHERE f.car_id = c.car_id) AS cost_spread,
           (SELECT count(DISTINCT i) > 1 FROM inventory i WHERE i.car_id = c.car_id)
               OR (SELECT count(DISTINCT f) > 1 FROM financials f WHERE f.car_id = c.car_id) AS conflicting
    FROM (SELECT car_id FROM inventory UNION SELECT car_id FROM financials) c)
WHERE car_id IS NOT NULL AND NOT (inventory_rows = 1 AND financial_rows = 1)
