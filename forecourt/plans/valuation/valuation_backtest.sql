-- uses: car_valuation
WITH deals AS (
    SELECT DISTINCT *, round(10000 * pm_price) - deal_price AS miss
    FROM car_valuation WHERE is_sold = 1 AND deal_price > 0 AND pm_price IS NOT NULL)
SELECT date_trunc('month', select_partition_month)::DATE AS sale_month, detection_level, count(*) AS deals,
       avg(miss) AS bias, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss) / deal_price) AS mape
FROM deals
GROUP BY ALL
