-- uses: score_requests
WITH offers AS (
    SELECT car_id, province, min(pm) AS pm
    FROM score_requests
    WHERE cohort IN ('stock', 'forward') AND select_partition_month = DATE '2018-09-18'
      AND car_id IS NOT NULL AND pm IS NOT NULL
    GROUP BY ALL)
SELECT car_id, (row_number() OVER (PARTITION BY car_id ORDER BY round(pm, 6) DESC, province))::INT AS place,
       province, pm, avg(pm) OVER (PARTITION BY car_id) AS mean_pm
FROM offers
QUALIFY place <= 3
