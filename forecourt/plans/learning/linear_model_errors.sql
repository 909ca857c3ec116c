-- uses: car_valuation, fitted_car_valuation
-- The columns of the price model comparison that SQL can state: those of the two models made of straight lines.
WITH fitted AS (
    SELECT DISTINCT (select_model_id, select_regdate, select_partition_month) AS request, pm_price AS fitted_price
    FROM fitted_car_valuation),
sales AS (
    SELECT series, select_partition_month >= DATE '2018-06-01' AS held_out, deal_price,
           round(10000 * pm_price) AS rate_card, round(10000 * fitted_price) AS series_lines,
           rate_card > 0 AND series_lines IS NOT NULL AS is_compared
    FROM (SELECT DISTINCT * FROM car_valuation WHERE is_sold = 1 AND deal_price > 0)
    JOIN fitted ON request IS NOT DISTINCT FROM (select_model_id, select_regdate, select_partition_month)
    LEFT JOIN trim_catalog ON id_che300 = select_model_id)
SELECT series, held_out, count(*) AS sales, count(*) FILTER (is_compared) AS compared,
       median(abs(rate_card / deal_price - 1)) FILTER (is_compared) AS rate_card_error,
       median(abs(series_lines / deal_price - 1)) FILTER (is_compared) AS series_lines_error
FROM sales
GROUP BY ALL
