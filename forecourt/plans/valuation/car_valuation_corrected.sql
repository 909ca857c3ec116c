-- uses: rolling_horizon, registration_frequency, trim_rates, car_ledger
WITH modes AS (
    SELECT select_model_id, first(select_regdate ORDER BY votes DESC, select_regdate DESC) AS modal_date
    FROM registration_frequency WHERE select_regdate <> DATE '1899-12-31' GROUP BY ALL),
repaired AS (
    SELECT car_id, select_model_id, select_partition_month,
           CASE WHEN select_regdate = DATE '1899-12-31' THEN modal_date ELSE select_regdate END AS registered,
           (select_partition_month - registered) / 365 AS age,
           CASE WHEN select_mile > 0 THEN select_mile ELSE 3 * round(age, 2) END AS mileage
    FROM rolling_horizon LEFT JOIN modes USING (select_model_id)),
scored AS (
    SELECT q.*, model_name, model_price,
           CASE WHEN province IS NOT NULL THEN
               model_price * least(0.95e0, greatest(0.05e0, base_ratio - per_year * age - per_mile * mileage))
               END AS fb,
           fb * auction_ratio AS pm
    FROM repaired q
    LEFT JOIN trim_catalog t ON t.id_che300 = select_model_id
    LEFT JOIN trim_rates r ON r.id_che300 = CASE WHEN age IS NOT NULL THEN select_model_id END),
priced AS (
    SELECT car_id, select_model_id, model_name AS select_model_name, model_price AS select_model_price,
           registered AS select_regdate, select_partition_month, mileage AS select_mile,
           floor(sum(floor(fb * 1e6 + 0.5e0)) / (count(fb) * 1e4) + 0.5e0) / 100 AS fb_price,
           floor(sum(floor(pm * 1e6 + 0.5e0)) / (count(pm) * 1e4) + 0.5e0) / 100 AS pm_price
    FROM scored GROUP BY ALL)
SELECT * REPLACE (CASE WHEN is_sold = 0 THEN 10000 * pm_price ELSE deal_price END AS deal_price)
FROM priced JOIN car_ledger USING (car_id)
