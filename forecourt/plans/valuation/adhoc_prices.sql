-- uses: adhoc_predictions
SELECT select_model_name, select_model_price, select_regdate, select_partition_month,
       if(count(fb) = count(*), floor(sum(floor(fb * 1e6 + 0.5e0)) / (count(*) * 1e4) + 0.5e0) / 100, NULL) AS fb_price,
       if(count(pm) = count(*), floor(sum(floor(pm * 1e6 + 0.5e0)) / (count(*) * 1e4) + 0.5e0) / 100, NULL) AS pm_price
FROM adhoc_predictions
GROUP BY ALL
