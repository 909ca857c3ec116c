-- uses: valuation_requests, clean_listings
WITH fleet AS (
    SELECT series, count(DISTINCT car_id) FILTER (cohort <> 'sold') AS unsold_cars,
           count(DISTINCT car_id) FILTER (
               cohort = 'sold' AND select_partition_month BETWEEN '2018-06-20' AND '2018-09-17') AS recent_sales
    FROM valuation_requests JOIN trim_catalog ON id_che300 = select_model_id
    WHERE series IS NOT NULL GROUP BY series),
market AS (
    SELECT series, count(*) AS listed
    FROM clean_listings WHERE update_time::DATE BETWEEN '2018-06-20' AND '2018-09-17' GROUP BY series)
SELECT fleet.*, coalesce(listed, 0) AS market_rows, unsold_cars / (unsold_cars + market_rows) AS own_share,
       90 * unsold_cars / nullif(recent_sales, 0) AS days_of_stock
FROM fleet LEFT JOIN market USING (series)
WHERE unsold_cars > 0
