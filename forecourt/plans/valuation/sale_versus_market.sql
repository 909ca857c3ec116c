-- uses: valuation_requests, clean_listings
WITH sales AS (
    SELECT DISTINCT car_id, select_model_id, select_partition_month AS sale_day,
           (SELECT max(deal_price) FROM financials f WHERE f.car_id = r.car_id) AS deal_price
    FROM valuation_requests r
    WHERE cohort = 'sold' AND car_id IS NOT NULL AND select_model_id IS NOT NULL)
SELECT sales.*, count(*) FILTER (update_time::DATE >= sale_day - 30) AS market_rows,
       10000 * avg(quotes) FILTER (update_time::DATE >= sale_day - 30) AS market_price,
       max(update_time)::DATE AS last_listed
FROM sales LEFT JOIN clean_listings ON id_che300 = select_model_id AND update_time::DATE < sale_day
GROUP BY car_id, select_model_id, sale_day, deal_price
