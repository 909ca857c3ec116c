-- uses: estimate_mileage, trim_rates
WITH scored AS (
    SELECT q.*, model_name, model_price,
           CASE WHEN province IS NOT NULL THEN model_price * least(0.95e0, greatest(0.05e0,
               base_ratio - per_year * ((select_partition_month - select_regdate) / 365) - per_mile * select_mile))
           END AS fb,
           fb * auction_ratio AS pm
    FROM estimate_mileage q
    LEFT JOIN trim_catalog t ON t.id_che300 = select_model_id
    LEFT JOIN trim_rates r ON r.id_che300 = select_model_id)
SELECT select_model_id, model_name AS select_model_name, model_price AS select_model_price, select_regdate,
       strftime(select_partition_month, '%Y') AS select_partition_month,
       if(count(fb) = count(*), floor(sum(floor(fb * 1e6 + 0.5e0)) / (count(*) * 1e4) + 0.5e0) / 100, NULL) AS fb_price,
       if(count(pm) = count(*), floor(sum(floor(pm * 1e6 + 0.5e0)) / (count(*) * 1e4) + 0.5e0) / 100, NULL) AS pm_price
FROM scored
GROUP BY ALL
