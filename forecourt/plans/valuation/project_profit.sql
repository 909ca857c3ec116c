-- uses: car_valuation
WITH cars AS (
    SELECT project_name, is_sold, car_id,
           avg(cost) FILTER (deal_price IS NOT NULL) AS paid, avg(deal_price) FILTER (cost IS NOT NULL) AS proceeds
    FROM car_valuation
    WHERE is_sold = 1 OR (is_sold = 0 AND select_partition_month = DATE '2018-09-18')
    GROUP BY ALL)
SELECT project_name, is_sold, count(*) AS cars, count(paid) AS priced_cars,
       count(*) FILTER (paid - proceeds > 0.001e0) AS loss_cars,
       coalesce(sum(paid), 0) AS total_cost, coalesce(sum(proceeds), 0) AS total_proceeds,
       total_proceeds / nullif(total_cost, 0) AS return_ratio
FROM cars
GROUP BY project_name, is_sold
