-- uses: valuation_requests, fit_price_model, province_price_offsets, car_ledger
WITH lines AS (SELECT *, unnest((SELECT list(ratio_offset) FROM province_price_offsets)) AS ratio_offset
               FROM fit_price_model),
scored AS (
    SELECT q.*, model_name, model_price,
           intercept + age_slope * ((select_partition_month - select_regdate) / 365) + mile_slope * select_mile
               + ratio_offset AS ratio,
           CASE WHEN ratio IS NOT NULL THEN model_price * least(0.95e0, greatest(0.05e0, ratio)) END AS fb,
           0.9e0 * fb AS pm
    FROM valuation_requests q LEFT JOIN trim_catalog ON id_che300 = select_model_id LEFT JOIN lines USING (series)),
priced AS (
    SELECT car_id, select_model_id, model_name AS select_model_name, model_price AS select_model_price,
           select_regdate, select_partition_month, select_mile,
           if(count(fb) = count(*),
              floor(sum(floor(fb * 1e6 + 0.5e0)) / (count(*) * 1e4) + 0.5e0) / 100, NULL) AS fb_price,
           if(count(pm) = count(*),
              floor(sum(floor(pm * 1e6 + 0.5e0)) / (count(*) * 1e4) + 0.5e0) / 100, NULL) AS pm_price
    FROM scored GROUP BY ALL)
SELECT * REPLACE (CASE WHEN is_sold = 0 THEN 10000 * pm_price ELSE deal_price END AS deal_price)
FROM priced JOIN car_ledger USING (car_id)
