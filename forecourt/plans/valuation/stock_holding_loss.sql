-- uses: car_valuation
WITH unsold AS (
    SELECT car_id, select_partition_month AS day, round(deal_price) AS worth,
           max(cost) OVER (PARTITION BY car_id) AS cost
    FROM car_valuation WHERE is_sold = 0 AND pm_price IS NOT NULL)
SELECT car_id, cost,
       min(worth) FILTER (day = DATE '2018-09-18') AS value_now,
       min(worth) FILTER (day = DATE '2019-01-20') AS value_later,
       value_now - value_later AS holding_loss,
       min(day) FILTER (worth < cost) AS below_cost_from
FROM unsold
GROUP BY car_id, cost
