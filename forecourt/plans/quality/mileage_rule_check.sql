WITH cars AS (
    SELECT *, CASE WHEN is_sold = 1 AND sell_time IS NOT NULL THEN sell_time::DATE ELSE DATE '2018-09-18' END
              - license_reg_date AS days
    FROM inventory)
SELECT belong_project, count(*) AS car_rows, median(365 * kilometre / days) AS median_yearly_km,
       count(*) FILTER (365 * kilometre > 30000 * days) AS above_rule
FROM cars
WHERE kilometre > 0 AND license_reg_date <> DATE '1899-12-31' AND days > 0
GROUP BY belong_project
